"""Access to a dataset directory that stores each input as a ``<name>.parquet`` table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.sources import feed, lookups
from skytally.sources.lookups import Lookups


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a dataset directory on demand, using their declared schemas."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def flights(self) -> DataFrame:
        """Read the flights with their standard columns."""
        return feed.read_flights(self.spark, self.location("flights"))

    def flights_with_extras(self) -> DataFrame:
        """Read the flights with their standard columns, then any extras found by schema merging."""
        location = self.location("flights")
        merged_schema = self.spark.read.parquet(location, mergeSchema=True).schema
        extra_fields = schemas.select_fields(
            merged_schema,
            *[n for n in merged_schema.names if n not in schemas.FLIGHTS_SCHEMA.names],
        )
        return feed.read_flights(
            self.spark,
            location,
            schemas.build_schema(schemas.FLIGHTS_SCHEMA, extra_fields),
        )

    def feed_lines(self) -> DataFrame:
        return feed.read_feed_lines(self.spark, self.location("feed_lines"))

    def airports(self) -> DataFrame:
        return lookups.prepare_airports(self._read("airports", schemas.AIRPORTS_SCHEMA))

    def airfields(self, id_col: str = "ident") -> DataFrame:
        return lookups.prepare_airfields(
            self._read("airports", schemas.AIRPORTS_SCHEMA), id_col
        )

    def planes(self) -> DataFrame:
        return lookups.prepare_planes(self._read("planes", schemas.PLANES_SCHEMA))

    def makers(self) -> DataFrame:
        return lookups.prepare_makers(
            self._read("plane_makers", schemas.PLANE_MAKERS_SCHEMA)
        )

    def airlines(self) -> DataFrame:
        return lookups.prepare_airlines(self._read("airlines", schemas.AIRLINES_SCHEMA))

    def lookups(self) -> Lookups:
        """Return the current lookup tables."""
        return Lookups(self.airports(), self.planes(), self.airlines())

    def lookup_lines(self, name: str) -> DataFrame:
        """Read the raw lines of the next version of a lookup file."""
        return self._read(name, schemas.LOOKUP_LINES_SCHEMA)

    def next_lookups(self) -> Lookups:
        """Parse the next version of the lookup tables."""
        return Lookups(
            lookups.parse_airport_lines(self.lookup_lines("airport_lines")),
            lookups.parse_plane_lines(self.lookup_lines("plane_lines")),
            lookups.parse_airline_lines(self.lookup_lines("airline_lines")),
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(name))
