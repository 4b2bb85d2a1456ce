"""Permissive CSV loading: stage every good record and quarantine only the bad ones."""

from pyspark.sql import DataFrame

from tripflow.scratch import ScratchDir
from tripflow.sources.trip_csv import bad_records, filter_good_records, parse_records
from tripflow.sources.warehouse import Warehouse

GOOD_RECORDS_TABLE = "staged_records"
QUARANTINE_TABLE = "quarantined_records"


def stage_with_quarantine(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Overwrite the staging and quarantine tables from the given files, and return the quarantined records.

    Each quarantined record includes its source file, record number, rejection reason and original text.
    """
    with ScratchDir(warehouse.spark) as scratch:
        records_df = scratch.keep(parse_records(files_df))
        warehouse.replace_table(GOOD_RECORDS_TABLE, filter_good_records(records_df))
        return warehouse.replace_table(QUARANTINE_TABLE, bad_records(records_df))
