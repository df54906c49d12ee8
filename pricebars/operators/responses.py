"""Screening and decoding of landed vendor responses.

A body is parsed once into a VARIANT with ``try_parse_json``; the checks and
the bar fields are read from that value with built-in variant functions, so
no Python touches a body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.schemas import RESULT_FIELDS

# Screening reasons, in the order the checks run.
SCREEN_REASONS = ["bad_status", "bad_json", "no_results", "bad_count"]
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; re-delivered copies are identical."""
    return responses.dropDuplicates(["response_id"])


def classify(responses: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (null when accepted) and the parsed ``_results`` array.

    Checks, first failure wins: status not 200; body not a JSON object;
    ``results`` missing, null, not an array or empty; ``resultsCount``
    missing, null, not a number or not above 0. The count need not equal the
    array length.
    """
    # Parsing ignores what follows the first value. In brackets, a second value makes the text
    # invalid or the array longer. The parsed text has a column of its own, so it is parsed once.
    parsed = responses.withColumn("_doc", F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))))
    whole = F.size(F.try_variant_get("_doc", "$", "array<variant>")) == 1
    is_object = F.coalesce(whole & F.col("body").rlike(r"^\s*\{") & F.col("body").rlike(r"\}\s*$"), F.lit(False))
    doc = F.col("_doc")
    results = F.try_variant_get(doc, "$[0].results", "array<variant>")
    count_type = F.schema_of_variant(F.variant_get(doc, "$[0].resultsCount", "variant"))
    count = F.try_variant_get(doc, "$[0].resultsCount", "double")
    reason = (
        F.when(F.col("status_code") != 200, F.lit("bad_status"))
        .when(~is_object, F.lit("bad_json"))
        .when(results.isNull() | (F.size(results) == 0), F.lit("no_results"))
        .when(
            count_type.isNull() | ~count_type.rlike(_NUMERIC) | count.isNull() | (count <= 0),
            F.lit("bad_count"),
        )
    )
    return parsed.select(*responses.columns, results.alias("_results"), reason.alias("reject_reason"))


def screen(responses: DataFrame) -> DataFrame:
    """Per distinct response: its outcome and, when accepted, its element count."""
    count = F.when(F.col("reject_reason").isNull(), F.size("_results")).cast("int").alias("result_count")
    outcomes = classify(responses).select("response_id", "portfolio", "symbol", "status_code", "reject_reason", count)
    return distinct_responses(outcomes)  # after screening, so no body is shuffled


def decode(classified: DataFrame) -> DataFrame:
    """One bar row per ``results`` element of each accepted classified response.

    ``portfolio`` and ``symbol`` are the requested ones, ``landed_at`` the
    receipt time; missing or null fields give null, whole numbers read as
    doubles for prices and volume.
    """
    # A null array gives no rows. A filter on the reason instead would parse each body again.
    accepted = F.when(F.col("reject_reason").isNull(), F.col("_results"))
    elements = classified.select(
        "response_id",
        "portfolio",
        "symbol",
        F.col("received_at").alias("landed_at"),
        F.explode(accepted).alias("_e"),
    )
    fields = [F.try_variant_get(F.col("_e"), f"$.{name}", kind).alias(name) for name, kind in RESULT_FIELDS]
    return elements.select("response_id", "portfolio", "symbol", *fields, "landed_at")


def decode_bars(responses: DataFrame) -> DataFrame:
    """Bars of every accepted response, each response id decoded once."""
    return decode(classify(distinct_responses(responses)))
