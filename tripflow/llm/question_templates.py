"""Normalise text into a template: lowercase words, with a typed placeholder for each variable value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.columns import with_computed

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"
# English number words, gendered pronouns (which vary with a name), and common units of length, mass, volume, time,
# currency and proportion.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
PRONOUNS = "he him his himself she her hers herself".split()
UNITS = (
    "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards "
    "mile miles mph mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds ml l liter "
    "liters litre litres cup cups gallon gallons second seconds minute minutes hour hours day days week weeks month "
    "months year years cent cents dollar dollars euro euros $ € £ ¥ percent % degree degrees"
).split()

_LETTER = r"[\p{L}\p{M}]"
_CAPITALISED = rf"\p{{Lu}}\p{{Ll}}{_LETTER}*+"
_NUMERIC_LITERAL = r"[0-9]+(?:[.,][0-9]+){0,8}"
# The lookahead rejects most words early, without trying every alternative.
_NUMBER_WORD = (
    rf"(?i:(?=[bdefhmnostz][ehilnouw])(?:{'|'.join(NUMBER_WORDS)}))(?!{_LETTER})"
)
# Matches consecutive capitalised words, a number with any trailing number words, a single word, or a unit symbol.
_TOKEN = (
    rf"{_CAPITALISED}(?:[ \n-]{_CAPITALISED})*+|(?:{_NUMERIC_LITERAL}|{_NUMBER_WORD})(?:[ \n-]{_NUMBER_WORD})*+"
    rf"|{_LETTER}++|[$€£¥%]"
)


def with_template_columns(df: DataFrame) -> DataFrame:
    """Replace `text` with `words`, `template` and `fillers`, the lowercased source value of each template token."""
    df = with_computed(
        df,
        written=F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_TOKEN), 0),
    )
    joined_tokens = F.replace(
        F.replace(F.array_join("written", "\t"), F.lit("\n"), F.lit(" ")),
        F.lit("-"),
        F.lit(" "),
    )
    df = with_computed(df.drop("text"), lowered=F.lower(joined_tokens))

    def split_or_empty(joined: Column, separator: str) -> Column:
        return F.when(F.size("written") > 0, F.split(joined, separator)).otherwise(
            F.array()
        )

    words = split_or_empty(F.replace("lowered", F.lit("\t"), F.lit(" ")), " ")
    df = with_computed(
        df, words=words, fillers=split_or_empty(F.col("lowered"), "\t")
    ).drop("lowered")
    return with_computed(
        df, template=F.zip_with("written", "fillers", _to_template_token)
    ).drop("written")


def is_placeholder(token: Column) -> Column:
    return token.startswith("<")


def with_sparse_spans(df: DataFrame, tokens_col: str, window_size: int) -> DataFrame:
    """Add `plain`, the positions of literal (non-placeholder) tokens, and `stretches`, the sparse spans.

    A span is sparse if it needs more than `window_size` tokens to cover half a window of literals. Each has a `start`,
    a `length` and its tokens joined into one `token`. Spans start and end on a literal, so both sides of a comparison
    get the same boundaries, and a long table of numbers falls in only a few spans.
    """
    positions = F.sequence(F.lit(0), F.size(tokens_col))
    df = with_computed(
        df,
        plain=F.filter(
            positions, lambda position: ~is_placeholder(F.get(tokens_col, position))
        ),
    )

    def span_length(literal_idx: Column) -> Column:
        return (
            F.get("plain", literal_idx + (window_size - 1) // 2)
            - F.get("plain", literal_idx)
            + 1
        )

    def build_span(literal_idx: Column) -> Column:
        start = F.get("plain", literal_idx)
        token = F.array_join(
            F.slice(tokens_col, start + 1, span_length(literal_idx)), " "
        )
        return F.struct(
            start.alias("start"),
            span_length(literal_idx).alias("length"),
            token.alias("token"),
        )

    sparse_idx = F.filter(
        F.sequence(F.lit(0), F.size("plain")),
        lambda idx: span_length(idx) > window_size,
    )
    return with_computed(df, stretches=F.transform(sparse_idx, build_span))


def _to_template_token(written: Column, filler: Column) -> Column:
    last_word = F.when(
        filler.contains(" "), F.substring_index(filler, " ", -1)
    ).otherwise(filler)
    placeholder = F.when(filler.isin(UNITS), UNIT).when(filler.isin(PRONOUNS), PRONOUN)
    placeholder = placeholder.when(last_word.isin(NUMBER_WORDS), NUMBER).otherwise(NAME)
    return (
        F.when(last_word.isin(*UNITS, *PRONOUNS, *NUMBER_WORDS), placeholder)
        .when(filler < ":", NUMBER)
        .when((written != filler) & written.rlike(f"^{_CAPITALISED}"), NAME)
        .otherwise(filler)
    )
