"""Flatten the scraper's nested JSON responses into quote rows.

Spark's JSON reader is permissive: it coerces numbers to strings and ignores trailing content after
a complete object. That would hide scraper bugs, so bodies are parsed as variants, which preserve
each value's type, and are validated against the declared schema before they are decoded.
"""

import operator
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from quoteladder.functions.binding import let
from quoteladder.operators.columns import with_columns_evaluated_once
from quoteladder.operators.staging import stage
from quoteladder.sources.schemas import SCRAPED_FIELDS, schema_of
from quoteladder.sources.sinks import store

_HEADER_FIELDS = ("quote_date", "part_no", "distributor")
OFFER_SCHEMA = schema_of("quoted_part_no", "manufacturer", *SCRAPED_FIELDS)
BODY_SCHEMA = schema_of(
    *_HEADER_FIELDS, "offers", quote_date=StringType(), offers=ArrayType(OFFER_SCHEMA)
)

# The variant types that a JSON value may have for each declared type.
_ACCEPTED_VARIANT_TYPES = {
    StringType(): ("STRING",),
    LongType(): ("BIGINT",),
    DoubleType(): ("BIGINT", "DECIMAL", "DOUBLE"),
}

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_conf_lock = threading.Lock()


def decode_responses(responses: DataFrame) -> DataFrame:
    """Return one staged row per response with its decoded ``answer``, or raw ``body`` if malformed.

    If a JSON object has duplicate keys, the last value is used.
    """
    bodies = responses.select("response_id", "body").distinct()
    decoded_body = F.when(
        _conforms_to_type(F.col("json"), BODY_SCHEMA),
        F.col("json").try_cast(BODY_SCHEMA),
    )
    with _allow_duplicate_keys(responses.sparkSession):
        parsed = with_columns_evaluated_once(
            bodies, json=_parse_json_strict(F.col("body"))
        )
        decoded = with_columns_evaluated_once(parsed, answer=decoded_body).selectExpr(
            "response_id",
            "if(answer.offers IS NULL, NULL, answer) AS answer",
            "if(answer.offers IS NULL, body, NULL) AS body",
        )
        return stage(decoded)


def ingest_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write the flattened ``offers`` and a ``quarantine`` of malformed bodies under ``output_dir``.

    Returns a status report covering every response: one 'ok' row per stored offer, and one 'empty'
    or 'bad' row per response that produced no offers.
    """
    decoded = decode_responses(responses)
    offers = decoded.select(
        "response_id", "answer.*", F.posexplode("answer.offers").alias("index", "offer")
    ).selectExpr("response_id", "index + 1 AS offer_no", *_HEADER_FIELDS, "offer.*")
    offers = store(offers, f"{output_dir}/offers")
    quarantined = store(
        decoded.filter("answer IS NULL").drop("answer"), f"{output_dir}/quarantine"
    )

    offer_report = offers.selectExpr(
        *offers.columns[:2],
        "'ok' AS status",
        *offers.columns[2:],
        "array_size(tiers) AS n_tiers",
        "array_min(tiers.price) AS min_price",
    ).drop("tiers")
    empty_responses = decoded.filter("array_size(answer.offers) = 0")
    no_offer_report = empty_responses.selectExpr(
        "response_id", "0 AS offer_no", "'empty' AS status"
    ).union(quarantined.selectExpr("response_id", "0", "'bad'"))
    return offer_report.unionByName(no_offer_report, allowMissingColumns=True)


@contextmanager
def _allow_duplicate_keys(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow duplicate keys. The variant parser only reads this from session config."""
    with _conf_lock:
        previous_value = spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF)
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
        try:
            yield
        finally:
            spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, previous_value)


def _parse_json_strict(body: Column) -> Column:
    """Parse the body as a variant; null unless it is one JSON value with no trailing content."""
    sentinel = uuid.uuid4().hex
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{sentinel}"]')))
    return let(
        wrapped.try_cast("array<variant>"),
        lambda items: F.when(
            F.get(items, 1).try_cast("string") == sentinel, F.get(items, 0)
        ),
    )


def _conforms_to_type(value: Column, data_type: DataType) -> Column:
    """Check that a variant matches the data type. Null, missing and extra fields are allowed."""
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        return F.forall(
            elements, lambda element: _conforms_to_type(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        return let(
            value.try_cast("map<string, variant>"),
            lambda fields: _fields_conform(fields, data_type),
        )
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        *_ACCEPTED_VARIANT_TYPES[data_type]
    )


def _fields_conform(fields: Column, schema: StructType) -> Column:
    checks = (
        fields[field.name].isNull()
        | F.is_variant_null(fields[field.name])
        | _conforms_to_type(fields[field.name], field.dataType)
        for field in schema
    )
    return reduce(operator.and_, checks, fields.isNotNull())
