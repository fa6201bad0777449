"""Schemas for all input tables, with the source file headers that map to each column."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from fleetroll.functions.names import quoted


@dataclass(frozen=True)
class Field:
    """A column definition: canonical name, Spark type and accepted source headers."""

    name: str
    type: str = "string"
    headers: tuple[str, ...] = ()


@dataclass(frozen=True)
class Layout:
    """The schema of an input table, with its CSV encoding and worksheet name."""

    name: str
    fields: tuple[Field, ...]
    encoding: str = "UTF-8"
    tab: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{quoted(field.name)} {field.type}" for field in self.fields)

    def only(self, *names: str) -> Layout:
        """Return a layout with only the given columns, so the input may omit the others."""
        fields_by_name = {field.name: field for field in self.fields}
        return replace(self, fields=tuple(fields_by_name[name] for name in names))

    def with_types(self, types: Mapping[str, str]) -> Layout:
        """Return a layout with the given column types overridden."""
        fields = (
            replace(field, type=types.get(field.name, field.type))
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))


VESSEL_NUMBER_HEADERS = ("LR No", "LRNo", "IMO No")

SHIP_REGISTER = Layout(
    "ship_register",
    (
        Field("imo_no", "bigint", ("IMO No",)),
        Field("ship_name", "string", ("Ship Name",)),
        Field("manager_name", "string", ("Technical Manager Name",)),
        Field("manager_country", "string", ("Technical Manager Country of Domicile",)),
        Field("type_detail", "string", ("Type detail",)),
        Field("class1", "string", ("Class1",)),
        Field("class2", "string", ("Class 2",)),
        Field("gb_owner", "string", ("GB Owner",)),
        Field("gbo_country", "string", ("GBO Country",)),
        Field("lbp", "double", ("LBP",)),
        Field("gt", "bigint", ("GT",)),
        Field("dwt", "bigint", ("DWT",)),
        Field("ship_status", "string", ("Ship Status",)),
        Field("dob", "bigint", ("DOB",)),
        Field("cob", "string", ("COB",)),
        Field("ship_builder", "string", ("Ship Builder",)),
        Field("yard_no", "string", ("Yard No",)),
        Field("built_to_lr_class", "string", ("Built to LR Class",)),
        Field("ssd", "string", ("SSD",)),
        Field("glimo", "bigint", ("GLIMO",)),
    ),
)

FLEET_LIST = Layout(
    "fleet_list",
    (
        Field("lr_no", "bigint", VESSEL_NUMBER_HEADERS),
        Field("ship_name", "string", ("Ship Name",)),
        Field("client_name", "string", ("Client Name",)),
        Field("status", "string", ("Status",)),
        Field("contract_signed_date", "string", ("Contract Signed Date",)),
        Field("remarks", "string", ("Remarks",)),
        Field("project_type", "string", ("Project Type",)),
        Field("country", "string", ("Country",)),
        Field("client_report", "string", ("Client Report",)),
        Field("document_folder", "string", ("Documents",)),
        Field("last_updated", "timestamp_ntz", ("Last Updated",)),
        Field("annual_sub_month", "string", ("Annual Sub Month",)),
    ),
)

CASE_SUMMARY = Layout(
    "case_summary",
    (
        Field("imo_no", "bigint", VESSEL_NUMBER_HEADERS),
        # The CSV export prefixes this header with the service name, hence the wildcard.
        Field("note_flag", "string", ("*NOTE FLAG",)),
        Field("eco_flag", "string", ("ECO NOTATION FLAG",)),
    ),
)

MODEL_LIST = Layout(
    "model_list",
    (
        Field("lr_no", "bigint", VESSEL_NUMBER_HEADERS),
        Field("model_ref", "string", ("Model Ref",)),
        Field("modified_at", "timestamp_ntz", ("Last Updated",)),
    ),
)

COUNTRY_AREAS = Layout(
    "country_areas",
    (
        Field("manager_country", "string", ("Technical Manager Country of Domicile",)),
        Field("area", "string", ("Area",)),
    ),
    encoding="ISO-8859-1",
)

SHIP_TYPES = Layout(
    "ship_types",
    (
        Field("type_detail", "string", ("Type detail",)),
        Field("ship_type", "string", ("Ship Type",)),
    ),
)

FEE_TARIFF = Layout("fee_tariff", (Field("fee_label"), Field("fee", "bigint")))

SISTER_KEYS = Layout("sister_keys", (Field("imo_no", "bigint", VESSEL_NUMBER_HEADERS),))

FLEET_CHANGES = Layout(
    "fleet_changes",
    (
        Field("change_id", "bigint"),
        Field("lr_no", "bigint", VESSEL_NUMBER_HEADERS),
        Field("change_kind"),
        Field("status"),
        Field("client_name"),
        Field("changed_at", "timestamp_ntz"),
        Field("received_at", "timestamp_ntz"),
    ),
)

MARKET_SHEET = Layout(
    "market_sheet",
    (
        Field("technical_manager", "string", ("Technical.Manager",)),
        Field("tech_manager_domicile", "string", ("Tech Manager Domicile",)),
        Field("lr_region", "string", ("LR Region",)),
        Field("ship_type_profile_main", "string", ("Ship Type Profile Main",)),
        Field("classgroup", "string", ("ClassGroup",)),
        # The pound sign is already mis-encoded (mojibake) in the source workbooks.
        Field("approx_enrol_fee", "string", ("Approx. Enrol Fee Â£",)),
        Field("imo_no", "string", ("IMO No",)),
        Field("ship_name", "string", ("Ship Name",)),
        Field("gt", "string", ("GT",)),
        Field("lbp", "string", ("LBP",)),
        Field("remarks", "string", ("Remarks",)),
        Field("spare", "string", ("Spare",)),
    ),
    tab="Fleet detail",
)

SHEET_ROWS = Layout(
    "sheet_rows",
    (Field("row_id", "bigint"), Field("uploaded_on", "date"), *MARKET_SHEET.fields),
)

OFFICE_DETAIL = Layout(
    "office_detail",
    (
        Field("imo_no", "bigint", ("IMO No",)),
        Field("manager_name", "string", ("Technical Manager Name",)),
        Field("manager_country", "string", ("Technical Manager Country of Domicile",)),
        Field("area", "string", ("Area",)),
        Field("client_name", "string", ("Client Name",)),
        Field("ship_name", "string", ("Ship Name",)),
        Field("ship_type", "string", ("Ship Type",)),
        Field("class1", "string", ("Class1",)),
        Field("gt", "bigint", ("GT",)),
        Field("dob", "bigint", ("DOB",)),
        Field("cob", "string", ("COB",)),
        Field("status", "string", ("Status",)),
        Field("enrol_fee", "bigint", ("Enrol Fee",)),
    ),
)

LIST_PAGES = Layout(
    "list_pages",
    (
        Field("page_id", "bigint"),
        Field("site_id", "bigint"),
        Field("list_name"),
        Field("export_id", "bigint"),
        Field("url"),
        Field("fetched_at", "timestamp_ntz"),
        Field("http_status", "int"),
        Field("body"),
    ),
)

LANDED_FILES = Layout(
    "landed_files",
    (
        Field("file_id", "bigint"),
        Field("feed"),
        Field("file_name"),
        Field("landed_at", "timestamp_ntz"),
        Field("file_bytes", "binary"),
    ),
)

TABLES = {
    layout.name: layout
    for layout in (
        SHIP_REGISTER,
        FLEET_LIST,
        CASE_SUMMARY,
        MODEL_LIST,
        COUNTRY_AREAS,
        SHIP_TYPES,
        FEE_TARIFF,
        FLEET_CHANGES,
        SHEET_ROWS,
        OFFICE_DETAIL,
        LIST_PAGES,
        LANDED_FILES,
    )
}
