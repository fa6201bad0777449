"""Cleaning rules for manually entered market sheet data."""

from pyspark.sql import DataFrame

from fleetroll.config import SHEET_KEY
from fleetroll.functions.numbers import vessel_number
from fleetroll.operators.cleaning import collapse_whitespace
from fleetroll.operators.columns import with_column_evaluated_once

# The two dimensions of every sheet crosstab, mapped to their source columns.
CROSSTAB_DIMENSIONS = {"ship": "ship_type_profile_main", "class": "classgroup"}
# Report grouping columns. They are compared as strings even when they contain only digits.
LABEL_COLUMNS = (*SHEET_KEY, *CROSSTAB_DIMENSIONS.values())


def clean_vessel_rows(sheet_rows: DataFrame) -> DataFrame:
    """Collapse whitespace, parse ``imo_no`` as a number and drop rows without a valid vessel number."""
    parsed_df = with_column_evaluated_once(
        collapse_whitespace(sheet_rows), "imo_no", vessel_number("imo_no")
    )
    return parsed_df.dropna(subset="imo_no")
