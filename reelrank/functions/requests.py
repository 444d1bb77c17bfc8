"""Column expressions over JSON scoring-request bodies.

Bodies are parsed once into Spark's VARIANT type, which keeps JSON types:
an id is valid only when it is a JSON integer (``BIGINT`` in the variant
schema), so strings, nulls, decimals such as 1.0 and missing keys are all
rejected without a Python parser.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORDS_PATH = "$.dataframe_records"
USER_KEY = "$.userId"
MOVIE_KEY = "$.movieId"
END_MARK = "end of body"


def parsed(body: str | Column = "body") -> Column:
    """The body as VARIANT; null when it is not one valid JSON value.

    The parser ignores text after a value, so the body is parsed as the first
    of two array elements: with anything else behind it, the second is missing.
    """
    b = F.col(body) if isinstance(body, str) else body
    return once(F.try_parse_json(F.concat(F.lit("["), b, F.lit(f',"{END_MARK}"]'))), _whole_value)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _whole_value(both: Column) -> Column:
    whole = (F.size(F.try_variant_get(both, "$", "array<variant>")) == 2) \
        & (F.try_variant_get(both, "$[1]", "string") == END_MARK)
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def checked(body: str | Column = "body") -> Column:
    """``reason`` (see below; null for a valid body) and ``records``: its user and movie ids in order."""
    def check(doc: Column) -> Column:
        return once(records(doc), lambda recs: once(reason(doc, recs), lambda why: F.struct(
            why.alias("reason"), F.when(why.isNull(), F.transform(recs, lambda r: F.struct(
                record_user(r).alias("user_id"), record_movie(r).alias("movie_id")))).alias("records"))))

    return once(parsed(body), check)


def records(doc: Column) -> Column:
    """The ``dataframe_records`` array of a parsed body, or null when it is not an array."""
    return F.try_variant_get(doc, RECORDS_PATH, "array<variant>")


def is_object(value: Column) -> Column:
    return F.startswith(F.schema_of_variant(value), F.lit("OBJECT<"))


def is_integer_field(record: Column, path: str) -> Column:
    field = F.variant_get(record, path, "variant")
    return F.coalesce(F.schema_of_variant(field) == F.lit("BIGINT"), F.lit(False))


def record_ok(record: Column) -> Column:
    """An object whose userId and movieId are both JSON integers."""
    return (F.coalesce(is_object(record), F.lit(False))
            & is_integer_field(record, USER_KEY) & is_integer_field(record, MOVIE_KEY))


def reason(doc: Column, recs: Column) -> Column:
    """Why a body cannot be scored, or null when it can.

    'unparsable' (not JSON), 'no_records' (not an object holding a
    dataframe_records array) or 'bad_record' (an element that is not an object
    with integer userId and movieId). An empty array is valid.
    """
    top_is_object = F.coalesce(is_object(doc), F.lit(False))
    return (F.when(doc.isNull(), F.lit("unparsable"))
            .when(~top_is_object | recs.isNull(), F.lit("no_records"))
            .when(F.exists(recs, lambda r: ~record_ok(r)), F.lit("bad_record")))


def record_user(record: Column) -> Column:
    return F.variant_get(record, USER_KEY, "bigint")


def record_movie(record: Column) -> Column:
    return F.variant_get(record, MOVIE_KEY, "bigint")
