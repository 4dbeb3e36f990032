"""JSON helpers over Spark's VARIANT type.

App logs arrive as open JSON objects whose members may be strings, numbers
or nested objects.  Parsing once into a VARIANT keeps the JSON type of every
member, which lets the operators tell ``"ts": 123`` from ``"ts": "123"``
and keep unknown members such as ``ext`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON allows space, tab, line feed and carriage return before a value.
_OBJECT_START = r"^[ \t\n\r]*\{"


_END = "end of the text, as set by the reader"


def parse_variant(text: Column) -> Column:
    """The text parsed as JSON, or null when it is not exactly one JSON value.

    Spark's parser stops after the first value and accepts what follows.  So
    the text is parsed as the first element of an array whose second element
    marks the end: anything behind the value takes the marker's place.
    """
    return _before_mark(_marked(text))


def _marked(text: Column) -> Column:
    """The text and the end marker parsed as one array."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def _before_mark(both: Column) -> Column:
    """The value parsed by ``_marked``, if nothing else stands before the marker."""
    ended = F.try_variant_get(both, "$[1]", "string") == _END
    return F.when(ended, F.variant_get(both, "$[0]", "variant"))


def accept_repeated_members(spark: SparkSession) -> None:
    """Let objects repeat a member, of which the last value counts, as most JSON
    readers do.  Spark's setting applies to the whole session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often they are used.

    They go through a one-element generator.  Predicates on them are then
    pushed down only to the generator, not below it, and the optimizer cannot
    copy their expressions into each place that uses them.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_parsed(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``: the JSON text parsed into a VARIANT, exactly once per message."""
    accept_repeated_members(df.sparkSession)
    marked = with_once(df, _marked=_marked(F.col(text_col)))
    return with_once(marked, **{name: _before_mark(F.col("_marked"))}).drop("_marked")


def members(parsed: Column, names: list[str]) -> Column:
    """The named top-level members as a struct of VARIANTs, found in one pass
    over the object; null when missing, or when ``parsed`` is no object."""
    return F.try_variant_get(parsed, "$", f"struct<{', '.join(f'`{n}`: variant' for n in names)}>")


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is a complete JSON object (never null)."""
    return F.coalesce(text.rlike(_OBJECT_START) & parsed.isNotNull(), F.lit(False))


def member(parsed: Column, name: str) -> Column:
    """One top-level member as a VARIANT (null when missing)."""
    return F.variant_get(parsed, _path(name), "variant")


def member_type(parsed: Column, name: str) -> Column:
    """The JSON type of one member: 'STRING', 'BIGINT', 'OBJECT<...>', 'VOID'..."""
    return F.schema_of_variant(member(parsed, name))


def string_member(parsed: Column, name: str) -> Column:
    """A member's value when it is a JSON string, verbatim; otherwise null."""
    return string_value(member(parsed, name))


def string_value(m: Column) -> Column:
    """A VARIANT's value when it is a JSON string, verbatim; otherwise null."""
    return F.when(F.schema_of_variant(m) == "STRING", F.variant_get(m, "$", "string"))


def integer_member(parsed: Column, name: str) -> Column:
    """A member's value when it is a JSON integer, as BIGINT; quoted numbers
    and fractions are null."""
    m = member(parsed, name)
    return F.when(F.schema_of_variant(m) == "BIGINT", F.variant_get(m, "$", "bigint"))


def epoch_millis_value(m: Column) -> Column:
    """A VARIANT holding epoch milliseconds as an integral JSON number or a
    string of digits, as BIGINT; null for anything else (fractions,
    exponents, signs in strings, overflow, null, missing)."""
    kind = F.schema_of_variant(m)
    as_text = F.variant_get(m, "$", "string")
    return (F.when(kind == "BIGINT", F.variant_get(m, "$", "bigint"))
             .when((kind == "STRING") & as_text.rlike(r"^[0-9]+\z"), as_text.try_cast("bigint")))


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"
