"""Merge new deliveries into stored tables.

Run a job with a fixed ``output_dir`` to persist its table across runs. Each change is one atomic, idempotent load of a
``StoredTable``: an interrupted job leaves the old or the new table intact, and already applied loads are skipped.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import aggregate, with_columns, project, union_all
from claimrisk.operators import merges
from claimrisk.operators.claim_files import parse_records
from claimrisk.operators.features import fill_nulls_with_zero
from claimrisk.operators.joins import skew_join
from claimrisk.operators.prepare import recode_beneficiaries
from claimrisk.plans.datasets import load_delivered_files
from claimrisk.schemas import (
    CLAIM_SCHEMAS,
    DEDUCTIBLE,
    FEATURE_NAMES,
    FEATURES,
    REIMBURSED,
    Feature,
    Statistic,
)
from claimrisk.session import run_in_parallel
from claimrisk.sources import filesystem
from claimrisk.sources.inputs import Inputs
from claimrisk.sources.outputs import has_output, write_csv
from claimrisk.sources.tables import stream_reader
from claimrisk.sources.versions import TABLE, StoredTable
from claimrisk.sources.workspace import (
    checkpoint,
    resolve_output_folder,
    new_scratch_path,
)
from claimrisk.streaming.features import StreamingFeatureTable

log = logging.getLogger(__name__)

_CLAIM_KEY = ("claim_type", "ClaimID")
_CLAIM_RECENCY_COLUMNS = ("received_at", "file_name", "record_no")
_CLAIM_DETAILS = ("Provider", "BeneID", "ClaimStartDt", REIMBURSED, DEDUCTIBLE)
_DELIVERED_ROWS = tuple(
    Feature(f"{claim_type}_delivered", claim_type, Statistic.TOTAL, "delivered")
    for claim_type in CLAIM_SCHEMAS
)


def upsert_claim_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the most recently delivered version of each claim, with one load per delivery month.

    A month is reloaded if its files have changed. Records with a null claim ID are quarantined in ``set_aside``.
    """
    folder = resolve_output_folder(spark, output_dir, "current-claims")
    table = StoredTable(
        spark,
        f"{folder}/{TABLE}",
        merges.MergeRule(merges.latest_row, _CLAIM_KEY, _CLAIM_RECENCY_COLUMNS),
    )
    quarantine = StoredTable(
        spark, f"{folder}/set_aside", merges.MergeRule(merges.distinct_rows)
    )
    files = with_columns(
        load_delivered_files(spark, data_dir),
        month="date_format(received_at, 'yyyy-MM')",
    )
    months = aggregate(
        files, ["month"], files=merges.fingerprint("file_name", "received_at")
    ).collect()
    applied = set(table.loads())
    pending = {
        month: load_id
        for month, fingerprint in sorted(months)
        if (load_id := f"{month}-{fingerprint}") not in applied
    }

    records = parse_records(files.filter(files.month.isin(*pending)))
    records = checkpoint(
        project(records, "month", *_CLAIM_KEY, *_CLAIM_DETAILS, *_CLAIM_RECENCY_COLUMNS)
    )
    if pending:
        quarantine.apply(
            f"load-{len(quarantine.loads())}",
            records.filter("ClaimID IS NULL").drop("month"),
        )
    claims = _stage_by_month(
        merges.latest_row(
            records.filter("ClaimID IS NOT NULL"),
            ["month", *_CLAIM_KEY],
            _CLAIM_RECENCY_COLUMNS,
        )
    )
    for month, load_id in pending.items():
        table.apply(load_id, claims.filter(f"month = '{month}'").drop("month"))
        log.info("Merged the claim files of %s", month)
    if not table.loads():
        table.apply("empty", claims.drop("month"))
    return table.read().drop("received_at")


def _stage_by_month(rows: DataFrame) -> DataFrame:
    """Stage rows as Parquet partitioned by month, so that each load reads only its own partition."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.partitionBy("month").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def upsert_beneficiaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming beneficiaries, replacing the stored rows for each delivered ID with all of its incoming rows.

    ``origin`` marks each ID as 'kept', 'updated' or 'inserted'. Rows with a null ID are quarantined in ``set_aside``.
    """
    folder = resolve_output_folder(spark, output_dir, "beneficiaries")
    table = StoredTable(
        spark, f"{folder}/{TABLE}", merges.MergeRule(merges.latest_load, ["BeneID"])
    )
    quarantine = StoredTable(spark, f"{folder}/set_aside")

    initial_df = Inputs.labelled(spark, data_dir)["beneficiaries"]
    incoming_df = Inputs.unlabelled(spark, data_dir)["beneficiaries"]
    apply_initial_load = partial(
        table.apply,
        "initial",
        with_columns(initial_df, origin="'kept'").filter("BeneID IS NOT NULL"),
    )

    def quarantine_null_ids() -> str:
        load_id = f"delivery-{aggregate(incoming_df, mark=merges.fingerprint(*incoming_df.columns)).first().mark}"
        quarantine.apply("initial", initial_df.filter("BeneID IS NULL"))
        quarantine.apply(load_id, incoming_df.filter("BeneID IS NULL"))
        return load_id

    _, delivery_load_id = run_in_parallel(
        spark, [apply_initial_load, quarantine_null_ids]
    )
    existing_ids = project(
        table.read_unmerged(), "BeneID", origin="'updated'"
    ).distinct()
    upserts = skew_join(
        incoming_df.filter("BeneID IS NOT NULL"), existing_ids, ["BeneID"], "left"
    ).fillna("inserted", ["origin"])
    table.apply(delivery_load_id, upserts)
    return table.read()


def refresh_scoring_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored scoring table with new claims, replacing only the affected providers' rows.

    The first run builds the table and the ``StreamingFeatureTable`` state; later runs scale with the delivery size.
    The ``delivered`` folder holds the records of every ingested file, and is also used to detect new files. If
    ``build_scoring_table`` has written its table to the same folder, it is overwritten with the refreshed table.
    """
    folder = resolve_output_folder(spark, output_dir, "scoring-table")
    inputs = Inputs.unlabelled(spark, data_dir)
    refreshed_expr = (
        f"{' + '.join(feature.name for feature in _DELIVERED_ROWS)} > 0 AS refreshed"
    )
    features = StreamingFeatureTable(
        folder,
        inputs["providers"].select("Provider"),
        FEATURES + _DELIVERED_ROWS,
        recode_beneficiaries(inputs["beneficiaries"]),
        publish=lambda table: fill_nulls_with_zero(table).selectExpr(
            "Provider", refreshed_expr, *FEATURE_NAMES
        ),
    )
    files = load_delivered_files(spark, data_dir).drop("received_at")
    journal_dir = f"{folder}/delivered"
    schema = parse_records(files).schema
    filesystem.create_folder(spark, journal_dir)
    delivered = with_columns(
        stream_reader(spark, None).schema(schema).parquet(journal_dir), delivered="1"
    )
    claims = union_all(
        [inputs.claim_stream(), delivered.drop("file_name", "record_no")]
    )
    if not features.table.loads():
        features.catch_up(claims)

    ingested_files = (
        spark.read.schema(schema)
        .parquet(journal_dir)
        .filter("record_no IS NULL OR record_no = 1")
    )
    new_files = files.join(ingested_files, "file_name", "left_anti")
    if not new_files.isEmpty():
        # Keep each source file in one part file, so an interrupted write never leaves a file partially ingested.
        parse_records(new_files, keep_empty=True).write.option(
            "maxRecordsPerFile", 0
        ).parquet(journal_dir, "append")
    table = features.catch_up(claims)
    if has_output(spark, folder):
        write_csv(table.drop("refreshed"), folder, edition=features.table.loads()[-1])
    return table
