"""Business constants and report profiles."""

from dataclasses import dataclass

# Status of a ship with a pending offer ("cse"). Any other status, including null, means enrolled ("csi").
OFFER_STATUS = "Contract sent"
# The seller's own class society.
OWN_CLASS = "LR"
# The country of build counted by the "jcob" metrics.
FOCUS_BUILD_COUNTRY = "Japan"
# The register's placeholder for a confidential owner.
UNDISCLOSED_OWNER = "Not disclosed"

# Report grouping keys for the vessel detail and the market sheet, respectively.
MANAGER_KEY = ("manager_name", "manager_country", "area")
SHEET_KEY = ("technical_manager", "tech_manager_domicile", "lr_region")

# Class societies that have a column in the manager summary, in column order.
CLASS_SOCIETIES = ("AB", "BV", "CC", "IR", "KR", "NK", "OT", "RI", "VL", "LR")

# Ship types that have a column in the manager summary, in column order. The profile adds yachts.
MERCHANT_SHIP_TYPES = (
    "Bulk carrier",
    "Container ship",
    "Ferry",
    "Gas",
    "General cargo",
    "Oil tanker",
    "OSV",
    "Other type",
    "Passenger",
    "Roro cargo",
    "Vehicle carrier",
)

# Default fees used when no tariff table is provided: enrolment types first, then ship types.
DEFAULT_TARIFF = {
    "transfer": 0,
    "enrolled_sister": 1000,
    "Lead": 5000,
    "Sister": 1000,
    "Passenger Ship": 10300,
    "Passenger": 10300,
    "Ferry": 10300,
    "Container": 7700,
    "Tanker": 5750,
    "Oil tanker": 5750,
    "Bulk Carrier": 6400,
    "Bulk carrier": 100,
    "Ro/Ro Cargo": 7700,
    "Roro cargo": 7700,
    "vehicle carrier": 7700,
    "Vehicle carrier": 7700,
    "gas": 7050,
    "General Cargo": 7050,
    "General cargo": 7050,
    "OSV": 7050,
    "Yacht": 9500,
    "Other": 7050,
    "Container ship": 100,
}


@dataclass(frozen=True)
class ReportProfile:
    """Settings that differ between the classic and corrected reports.

    Attributes:
        ship_types: Exact labels that the summary counts, in column order.
        match_flags: Derive ``transfer`` and ``enrolled_sister`` from the data and use them to set the
            enrolment type. Otherwise they are the constants N and Y.
        square_copies: Count m duplicate rows as m * m in ``enrol_lr_missing``.
        whole_fleet_flags: Set ``all_csi`` and ``all_lr`` when the count covers every row in the group.
            Otherwise they are set when it exceeds ``fleet_total``.
        count_prospect_offers: Report the offers made to prospects. Otherwise those metrics are 0.
    """

    ship_types: tuple[str, ...]
    match_flags: bool
    square_copies: bool
    whole_fleet_flags: bool
    count_prospect_offers: bool


# Preserves legacy behaviour, including quirks, so metrics stay comparable with published reports.
CLASSIC = ReportProfile(
    ship_types=(*MERCHANT_SHIP_TYPES, " Yacht"),
    match_flags=False,
    square_copies=True,
    whole_fleet_flags=False,
    count_prospect_offers=False,
)

CORRECTED = ReportProfile(
    ship_types=(*MERCHANT_SHIP_TYPES, "Yacht"),
    match_flags=True,
    square_copies=False,
    whole_fleet_flags=True,
    count_prospect_offers=True,
)

PROFILES = {"classic": CLASSIC, "corrected": CORRECTED}
