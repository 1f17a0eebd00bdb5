"""The extract job: split each fetched response into one JSON document per entity.

Landing a response is all-or-nothing, so the landing zone never contains surveys without the
dimension members from the same response.
"""

from collections.abc import Sequence
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pollhouse.functions.json_values import (
    allow_duplicate_keys,
    to_json_text,
    parse_json_object,
)
from pollhouse.lake import Lake
from pollhouse.operators.frames import any_of, evaluate_once, create_empty_df, spread
from pollhouse.plans.entries import UNREADABLE
from pollhouse.schemas import (
    API_SNAPSHOTS_SCHEMA,
    ENTITIES,
    TRUSTED_TABLES,
    build_schema,
)
from pollhouse.session import use_concurrent_writers
from pollhouse.sources import storage
from pollhouse.sources.tables import read_repartitioned, replace_table

LANDED_DOCUMENTS_SCHEMA = build_schema(
    API_SNAPSHOTS_SCHEMA["snapshot_id"],
    API_SNAPSHOTS_SCHEMA["fetched_at"],
    document=StringType(),
    entity=StringType(),
)

# The partition folder where Spark writes rows with a null entity.
_NULL_ENTITY_PARTITION = "entity=__HIVE_DEFAULT_PARTITION__"


def split_snapshots(
    snapshots: DataFrame, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Split each snapshot into `documents`, a map from entity to JSON text, or reject it.

    An entity's document is the value under its capitalised name. Rejected snapshots instead have a
    `reason`, their `missing_entities` and the original text in `raw`.
    """
    allow_duplicate_keys(snapshots.sparkSession)
    entity_names = list(dict.fromkeys(entity.lower() for entity in entities))
    if not entity_names:
        raise ValueError("No entity to land")
    parsed = evaluate_once(snapshots, texts=parse_json_object(F.col("body"), "string"))
    entity_keys = F.array(*map(F.lit, entity_names))
    documents = F.map_from_arrays(
        entity_keys, F.array(*map(_extract_document, entity_names))
    )
    values = F.when(
        _has_ambiguous_types(entity_names), parse_json_object(F.col("body"))
    )
    with_documents = evaluate_once(
        evaluate_once(parsed, values=values), documents=documents
    )

    missing = F.map_keys(
        F.map_filter("documents", lambda _, document: document.isNull())
    )
    reason = F.when(F.col("texts").isNull(), UNREADABLE).when(
        F.size(missing) > 0, "missing_entity"
    )
    return with_documents.select(
        "snapshot_id",
        "fetched_at",
        F.when(reason.isNull(), F.col("documents")).alias("documents"),
        reason.alias("reason"),
        missing.alias("missing_entities"),
        F.when(reason.isNotNull(), F.col("body")).alias("raw"),
    )


def _has_ambiguous_types(entities: Sequence[str]) -> Column:
    """Check whether any entity's value might not be a JSON object.

    Text starting with a brace is an object, unless a string in the body also starts with one.
    """
    body = F.col("body")
    texts = (F.col("texts")[entity.capitalize()] for entity in entities)
    may_be_string = body.contains('"{') | body.contains('"\\u007')
    return may_be_string | any_of(
        text.isNull() | ~text.startswith("{") for text in texts
    )


def _extract_document(entity: str) -> Column:
    key = entity.capitalize()
    return to_json_text(F.col("values")[key], F.col("texts")[key])


def land(
    snapshots: DataFrame,
    landing_folder: str,
    quarantine_folder: str,
    entities: Sequence[str] = ENTITIES,
) -> DataFrame:
    """Overwrite the landing folder and the snapshot quarantine, and return the landed documents.

    The documents are written once, to a staging folder next to the landing folder, and then moved
    into place. The landing folder is not modified until all responses have been read.
    """
    spark = snapshots.sparkSession
    documents = _explode_documents(split_snapshots(snapshots, entities))
    staging_folder = storage.new_owned_folder_path(
        f"{dirname(storage.qualify_path(spark, landing_folder))}/_drafts"
    )
    try:
        with use_concurrent_writers(spark, len(entities) + 2):
            documents.write.parquet(
                staging_folder, partitionBy="entity", compression="zstd"
            )
        raw_rejected = (
            spark.read.schema(documents.schema)
            .parquet(staging_folder)
            .filter(F.isnull("entity"))
        )
        rejected = split_snapshots(
            raw_rejected.withColumnRenamed("document", "body"), entities
        )
        replace_table(rejected.drop("documents"), quarantine_folder)
        replace_table(
            create_empty_df(spark, documents.schema),
            landing_folder,
            partition_by="entity",
        )
        for name in storage.list_names(spark, staging_folder):
            if name != _NULL_ENTITY_PARTITION:
                storage.move(
                    spark, f"{staging_folder}/{name}", f"{landing_folder}/{name}"
                )
    finally:
        storage.delete_owned_path(spark, staging_folder)
    return (
        spark.read.schema(documents.schema)
        .parquet(landing_folder)
        .select(*documents.columns)
    )


def _explode_documents(snapshots: DataFrame) -> DataFrame:
    """Return one row per document; a rejected snapshot yields its raw text with a null entity."""
    metadata_cols = "snapshot_id", "fetched_at"
    exploded = snapshots.select(
        *metadata_cols, "raw", F.explode_outer("documents").alias("entity", "document")
    )
    return exploded.select(
        *metadata_cols, "entity", F.coalesce("document", "raw").alias("document")
    )


def read_landing(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the documents written by `land` as input files for the load job."""
    return spread(
        as_landed_files(
            spark.read.schema(LANDED_DOCUMENTS_SCHEMA).parquet(lake.landing)
        )
    )


def as_landed_files(documents: DataFrame) -> DataFrame:
    """Select the documents that feed trusted tables and map them to the load job's input schema."""
    return documents.filter(F.col("entity").isin(*TRUSTED_TABLES)).select(
        F.col("snapshot_id").alias("file_id"),
        "entity",
        F.col("fetched_at").alias("landed_at"),
        F.col("document").alias("body"),
    )


def land_api_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entities: Sequence[str] = ENTITIES,
) -> DataFrame:
    """Land every complete response and return the documents with their key counts."""
    lake = Lake.at(spark, out_dir)
    snapshots = read_repartitioned(spark, data_dir, "api_snapshots")
    landed = land(snapshots, lake.landing, lake.quarantine("snapshots"), entities)
    # The faster `json_object_keys` returns null on very long numbers and keys, hence the fallback.
    keys = F.coalesce(
        F.array_distinct(F.json_object_keys("document")),
        F.map_keys(parse_json_object(F.col("document"), "string")),
    )
    key_count = F.array_size(keys).cast("bigint")
    return landed.select(
        "snapshot_id", "entity", "fetched_at", key_count.alias("key_count"), "document"
    )
