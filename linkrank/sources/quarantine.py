"""Validation and quarantine of input rows, shared by all readers."""

from pyspark.sql import Column, DataFrame

from linkrank.errors import BadInputError
from linkrank.sources.stored import VersionedTable


def validate_rows(
    df: DataFrame,
    is_valid: Column,
    error_message: str,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Return the valid rows; invalid rows raise an error, are quarantined or are dropped.

    Args:
        is_valid: the validation predicate, which must never evaluate to null.
        error_message: the description of an invalid row to use in the exception.
        strict: raise ``BadInputError`` if any row is invalid.
        quarantine: the path of a ``VersionedTable`` that stores each run's invalid rows. If neither
            this nor ``strict`` is set, invalid rows are dropped without an extra scan.
    """
    invalid_df = df.filter(~is_valid)
    if strict:
        invalid_row = invalid_df.first()
        if invalid_row is not None:
            raise BadInputError(f"{error_message}: {invalid_row.asDict()}")
    elif quarantine is not None:
        VersionedTable(df.sparkSession, quarantine).replace(invalid_df)
    return df.filter(is_valid)
