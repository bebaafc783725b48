"""Filter page captures against the blocklists and allowlists in effect at fetch time.

Each list is a change log of entries: (list_name, pattern, action, dated_at). A pattern is a host,
which also matches its subdomains, optionally followed by a path, which also matches its subpaths.
The action is ``block``, ``allow`` or ``remove``. An entry is valid from its date, inclusive, until
the next entry for the same pattern in the same list.

Each capture is exploded into the few patterns that could match it, which turns the as-of join into
an equi-join. Time is bucketed into periods, and an interval contained in one period also uses that
period as a join key. This limits skew: the history of a frequently changing pattern is neither sorted
in a single task nor joined in full to a capture.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    first,
    floor,
    lead,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    struct,
    transform,
    trim,
    unix_micros,
    when,
)

from skytally.llm.rows import unique_column_name, with_lookup_column
from skytally.llm.urls import extract_host, extract_path
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import keeps_only_result, materialize

# In ascending priority. Breaks ties between entries with the same date and equally specific matches.
ACTIONS = ("remove", "allow", "block")

_PERIOD_MICROS = 30 * 24 * 3600 * 10**6
_MAX_TIMESTAMP_MICROS = 2**63 - 1
_MULTI_PERIOD_SENTINEL = -(2**62)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to (list_name, host, path, action, valid_from, valid_to) intervals.

    A null valid_to means the entry is still valid. An entry without a date is valid from year 1.
    Entries without a host or a known action are ignored, as are duplicates and extra columns.
    """
    priority = array_position(lit(list(ACTIONS)), lower(trim("action")))
    parsed_entries = entries.select(
        "list_name",
        extract_host(regexp_replace("pattern", r"^\*\.", "")).alias("host"),
        extract_path(col("pattern")).alias("path"),
        coalesce("dated_at", expr("timestamp '0001-01-01 00:00:00Z'")).alias(
            "valid_from"
        ),
        priority.cast("int").alias("strength"),
    ).filter("host IS NOT NULL AND strength > 0")
    rule_keys = ["list_name", "host", "path"]
    changes = parsed_entries.groupBy(*rule_keys, "valid_from").agg(
        F.max("strength").alias("strength")
    )
    changes = changes.withColumn("period", _period(unix_micros("valid_from")))

    # The last change in a period is valid until the first change in the next non-empty period.
    period_window = Window.partitionBy(*rule_keys, "period").orderBy("valid_from")
    next_change = lead("valid_from").over(period_window)
    first_change = first("valid_from").over(period_window)
    period_intervals = changes.withColumns(
        {"valid_to": next_change, "opening": first_change}
    )
    next_period_change = lead("opening").over(
        Window.partitionBy(*rule_keys).orderBy("period")
    )
    last_intervals = period_intervals.filter("valid_to IS NULL").withColumn(
        "valid_to", next_period_change
    )
    action = element_at(lit(list(ACTIONS)), col("strength")).alias("action")
    intervals = period_intervals.filter("valid_to IS NOT NULL").union(last_intervals)
    return intervals.select(*rule_keys, action, "valid_from", "valid_to").filter(
        "action != 'remove'"
    )


def with_block_status(
    captures: DataFrame, entries: DataFrame, output_col: str = "verdict"
) -> DataFrame:
    """Add a (blocked, list_name, pattern, valid_from, valid_to) struct based on url and fetched_at.

    Matching entries valid at fetch time are ranked by longest host, then longest path, then ``block``
    over ``allow``, then list name descending. If nothing matches, or the url is null or has no host,
    the capture is not blocked and the other fields are null. Captures without a fetch time use the
    latest state of the lists. All rows and columns are preserved, except that an existing
    ``output_col`` is overwritten.
    """
    join_key = struct("url", "fetched_at")
    best_matches = _find_best_matching_entries(
        captures.select(join_key.alias("capture")), entries
    )
    joined, entry_col = with_lookup_column(captures, join_key, best_matches)
    entry = col(entry_col)
    status = struct(
        entry.action.eqNullSafe("block").alias("blocked"),
        *[
            entry[field].alias(field)
            for field in ("list_name", "pattern", "valid_from", "valid_to")
        ],
    )
    return joined.withColumn(output_col, status).drop(entry_col)


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop captures that were blocked at fetch time, preserving all columns."""
    status_col = unique_column_name(captures, "verdict")
    return (
        with_block_status(captures, entries, status_col)
        .filter(~col(status_col).blocked)
        .drop(status_col)
    )


@keeps_only_result
def _find_best_matching_entries(captures: DataFrame, entries: DataFrame) -> DataFrame:
    start = unix_micros("valid_from")
    end = _micros_or_max(col("valid_to"))
    period = when(_period(start) == _period(end), _period(start)).otherwise(
        _MULTI_PERIOD_SENTINEL
    )
    intervals = materialize(
        build_validity_intervals(entries).withColumn("period", period)
    )
    # No pattern has more host labels or path segments, so longer lookup keys can be skipped.
    max_labels, max_segments = intervals.selectExpr(
        r"nvl(max(size(split(host, '\\.'))), 1)", "nvl(max(size(split(path, '/'))), 1)"
    ).first()

    fetch_time = _micros_or_max(col("capture.fetched_at"))
    url = col("capture.url")
    lookup_keys = (
        captures.withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn(
            "host", explode(_cumulative_parts(col("host"), ".", -1, max_labels))
        )
        .withColumn(
            "path", explode(_cumulative_parts(col("path"), "/", 1, max_segments))
        )
        .withColumn(
            "period", explode(array(_period(fetch_time), lit(_MULTI_PERIOD_SENTINEL)))
        )
    )
    active_matches = lookup_keys.join(
        broadcast_if_small(intervals), ["host", "path", "period"]
    ).filter((start <= fetch_time) & ((fetch_time < end) | col("valid_to").isNull()))
    entry = struct(
        length("host").alias("host_length"),
        length("path").alias("path_length"),
        "action",
        "list_name",
        concat("host", "path").alias("pattern"),
        "valid_from",
        "valid_to",
    )
    return active_matches.groupBy("capture").agg(F.max(entry).alias("entry"))


def _cumulative_parts(
    text: Column, separator: str, direction: int, max_parts: int
) -> Column:
    """Return the prefixes of 1 to ``max_parts`` parts, or the suffixes if ``direction`` is -1."""
    n_parts = length(text) - length(replace(text, lit(separator))) + 1
    counts = sequence(lit(1), least(n_parts, lit(max_parts)))
    return transform(
        counts,
        lambda n: call_function("substring_index", text, lit(separator), n * direction),
    )


def _micros_or_max(timestamp: Column) -> Column:
    return coalesce(unix_micros(timestamp), lit(_MAX_TIMESTAMP_MICROS))


def _period(micros: Column) -> Column:
    return floor(micros / _PERIOD_MICROS)
