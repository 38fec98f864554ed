"""Flight detail documents: latest fetch per (run, flight), parsed into columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from contrail.schemas import DETAIL_DOCUMENTS, ROUTE_DOCUMENTS


def _listed(schema: ArrayType) -> Column:
    """The payload read as the first item of a list with an empty second one.

    Text after the object is then an error, or leaves the list without its second item.
    """
    return F.from_json(F.concat(F.lit("["), "payload", F.lit(",{}]")), schema)


def _typed(value: Column, name: str, kind: str) -> Column:
    return F.when(F.schema_of_variant(value) == name, F.try_variant_get(value, "$", kind))


def _text(value: Column) -> Column:
    return _typed(value, "STRING", "string")


def parse_details(documents: DataFrame) -> DataFrame:
    """Typed fields of each document, parsed once.

    A missing, NULL or mistyped field, and every field of a NULL or malformed
    payload, is NULL; such rows are kept. ``payload_ok`` tells whether the
    payload is one whole JSON object.
    """
    parsed = documents.select("run_id", "flight_id", "fetched_at", _listed(DETAIL_DOCUMENTS).alias("docs"))
    doc = F.get("docs", F.lit(0))
    typed, text = _typed, _text
    whole = lambda value: typed(value, "BIGINT", "bigint")
    return parsed.select(
        "run_id",
        "flight_id",
        "fetched_at",
        F.coalesce((F.size("docs") == 2) & doc.isNotNull(), F.lit(False)).alias("payload_ok"),
        whole(doc["time"]["real"]["departure"]).alias("departure_epoch"),
        whole(doc["time"]["real"]["arrival"]).alias("arrival_epoch"),
        whole(doc["time"]["scheduled"]["departure"]).alias("sched_departure_epoch"),
        whole(doc["time"]["scheduled"]["arrival"]).alias("sched_arrival_epoch"),
        text(doc["aircraft"]["model"]["text"]).alias("model_text"),
        text(doc["aircraft"]["model"]["code"]).alias("model_code"),
        text(doc["aircraft"]["registration"]).alias("registration"),
    )


def scan_details(flight_details: DataFrame) -> DataFrame:
    """One typed row per (run_id, flight_id) from its latest detail document.

    Documents are parsed before they are shuffled, so only the typed fields
    travel. Repeats of one fetch are copies; any of them stands for all.
    """
    parsed = parse_details(flight_details)
    newest = Window.partitionBy("run_id", "flight_id").orderBy(F.col("fetched_at").desc(), F.col("payload_ok").desc())
    return parsed.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def payload_health(flight_details: DataFrame) -> DataFrame:
    """How many latest documents parse as JSON objects and how many do not."""
    return scan_details(flight_details).agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(~F.col("payload_ok")).alias("n_unparsable"),
    )


def latest_per_flight(details: DataFrame, *required: str) -> DataFrame:
    """Per flight_id, the parsed row with the latest fetched_at having all
    ``required`` fields (ties to the greatest run_id).

    A flight's documents span only the runs it was seen in, so each group is
    small; the aggregate is partial before the shuffle.
    """
    having = details
    for name in required:
        having = having.where(F.col(name).isNotNull())
    fields = [c for c in details.columns if c not in ("flight_id",)]
    best = F.max_by(F.struct(*fields), F.struct("fetched_at", "run_id"))
    return having.groupBy("flight_id").agg(best.alias("best")).select("flight_id", "best.*")


def route_codes(flight_details: DataFrame, airports: DataFrame) -> DataFrame:
    """(flight_id, origin_code, destination_code): the newest known airport codes in each flight's documents.

    Each side is taken on its own, from the document fetched last among those
    with a code that ``airports`` (iata) has. Unparsable documents hold none.
    """
    parsed = flight_details.select("run_id", "flight_id", "fetched_at", _listed(ROUTE_DOCUMENTS).alias("docs"))
    whole = parsed.where(F.size("docs") == 2).withColumn("route", F.col("docs")[0]["airport"])
    found = whole.select("run_id", "flight_id", "fetched_at", *(_text(F.col("route")[s]["code"]["iata"]).alias(s) for s in ("origin", "destination")))
    codes = found.select(
        "flight_id", F.struct("fetched_at", "run_id").alias("document"),
        F.inline(F.array(*(F.struct(F.lit(s).alias("side"), F.col(s).alias("iata")) for s in ("origin", "destination")))),
    )
    known = codes.join(airports.select("iata"), "iata", "left_semi")
    newest = lambda side: F.max_by("iata", F.when(F.col("side") == side, F.struct("document", "iata"))).alias(f"{side}_code")
    return known.groupBy("flight_id").agg(newest("origin"), newest("destination"))
