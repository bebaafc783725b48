"""Convert text to a template by replacing numbers, names and units with typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, regexp_extract_all

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English words that are treated as numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion dozen half twice
""".split()

# Units of length, area, mass, volume, time, speed, currency, percentage, temperature, energy and data.
UNITS = """
mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer kilometers
millimetre millimetres centimetre centimetres metre metres kilometre kilometres
inch inches ft foot feet yd yard yards mile miles acre acres hectare hectares
mg g kg milligram milligrams gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds
ton tons tonne tonnes
ml l milliliter milliliters liter liters litre litres cup cups pint pints quart quarts
gallon gallons
ms sec second seconds min minute minutes hr hrs hour hours day days week weeks month months
year years mph kph knot knots
$ € £ ¥ ₹ cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
% percent ° degree degrees celsius fahrenheit kelvin
joule joules calorie calories watt watts kw kwh volt volts byte bytes kb mb gb tb
""".split()

# Words that are capitalised at the start of a sentence or question but are not names.
SENTENCE_STARTERS = """
After All An And Answer Are As Assume At Before But By Calculate Can Compute Determine Did Do Does
Each Every Find For From Given He Her His How If In Is It Let Now Of On Question She Since So Solve
Suppose That The Their Then There These They This To Was We What When Where Which While Who Why
With You
""".split()

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}]"
_CAPITALISED_PATTERN = rf"(?=\p{{Lu}})(?!(?:{'|'.join(SENTENCE_STARTERS)})\b)\p{{Lu}}\p{{Ll}}{_WORD_CHAR_PATTERN}*+"

# Matches a name of up to three words, a word, a number with its separators, or a unit symbol. The
# leading space and the first alternative are only a fast path for the most common tokens.
_TOKEN_PATTERN = (
    rf" ?+([a-z]++{_WORD_CHAR_PATTERN}*+|{_CAPITALISED_PATTERN}(?: {_CAPITALISED_PATTERN}){{0,2}}|{_WORD_CHAR_PATTERN}++"
    r"|\p{N}++(?:[.,/:]\p{N}++)*+|[\p{Sc}%°])"
)


def _case_variants(words: list[str]) -> tuple[str, ...]:
    return tuple(
        sorted(
            {
                variant
                for word in words
                for variant in (word, word.title(), word.upper())
            }
        )
    )


# Most tokens start with a-z and are classified without evaluating a regular expression.
_TOKEN_KIND_SQL = rf"""CASE
    WHEN token IN {_case_variants(NUMBER_WORDS + UNITS)}
        THEN if(token IN {_case_variants(UNITS)}, '{UNIT}', '{NUMBER}')
    WHEN token >= 'a' AND token < '{{' THEN lower(token)
    WHEN token RLIKE r'^\p{{N}}' THEN '{NUMBER}'
    WHEN token RLIKE r'^\p{{Lu}}\p{{Ll}}' AND token NOT IN {tuple(SENTENCE_STARTERS)} THEN '{NAME}'
    ELSE lower(token)
END"""


def with_template(texts: DataFrame) -> DataFrame:
    """Add a ``tokens`` column and a ``template`` column of placeholders and lowercase words."""
    tokens = regexp_extract_all("text", lit(_TOKEN_PATTERN), 1)
    template = expr(f"transform(tokens, token -> {_TOKEN_KIND_SQL})")
    return texts.withColumn("tokens", tokens).withColumn("template", template)


def is_slot(template_token: Column) -> Column:
    return template_token.isin(NUMBER, NAME, UNIT)
