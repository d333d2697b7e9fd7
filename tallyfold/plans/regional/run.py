"""End-to-end regional pipeline: load four CSV extracts and publish six reports."""

import logging

from pyspark.sql import SparkSession

from tallyfold.operators.relational import fingerprint
from tallyfold.plans.regional.reports import build_dashboard_reports
from tallyfold.plans.regional.staging import (
    get_extract_path,
    load_extracts,
    purge_empty_facts,
)
from tallyfold.sources.schemas import REGIONAL_TABLES
from tallyfold.sources.store import Draft, Snapshot, TableStore

STAGES = ("load", "purge", "report")

log = logging.getLogger(__name__)


def run_regional_reporting(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    country_name: str,
    last_stage: str = "report",
) -> Snapshot:
    """Run `STAGES` up to and including `last_stage`, and return the current snapshot of `output_dir`.

    Each stage publishes its tables together with a fingerprint of its input. Later runs skip stages
    that already completed for the same input: an interrupted run resumes, a different country reruns
    only the report stage, and new extracts rerun every stage.
    """
    store = TableStore(spark, output_dir)
    extracts_fingerprint = _fingerprint_extracts(spark, input_dir)
    stages = {
        "load": (extracts_fingerprint, lambda draft: load_extracts(draft, input_dir)),
        "purge": (extracts_fingerprint, purge_empty_facts),
        "report": (
            f"{extracts_fingerprint} {country_name}",
            lambda draft: write_reports(draft, country_name),
        ),
    }
    for stage_index, stage_name in enumerate(STAGES[: STAGES.index(last_stage) + 1]):
        input_fingerprint, run_stage = stages[stage_name]
        draft = store.draft()
        finished_stages = draft.notes.get("finished_stages", {})
        if finished_stages.get(stage_name) == input_fingerprint:
            log.info("Stage %s is already done.", stage_name)
            continue
        run_stage(draft)
        draft.notes["finished_stages"] = {
            stage: stages[stage][0] for stage in STAGES[: stage_index + 1]
        }
        log.info("Stage %s published version %d.", stage_name, draft.publish().version)
    return store.current()


def write_reports(draft: Draft, country_name: str) -> None:
    """Write the three level reports and the three reports for `country_name` from the staging tables."""
    draft.write_all(
        build_dashboard_reports(draft.tables(REGIONAL_TABLES), country_name)
    )


def _fingerprint_extracts(spark: SparkSession, input_dir: str) -> str:
    """Fingerprint the extracts by file path, size and modification time, without reading their contents."""
    files = spark.read.format("binaryFile").load(
        [get_extract_path(input_dir, name) for name in REGIONAL_TABLES]
    )
    return fingerprint(
        files.selectExpr("path", "length", "unix_micros(modificationTime) AS modified")
    )
