"""The incident record schema: field names, data types and primary key.

A record is one exposure of an incident. Exposure 0 is the event itself; 1, 2, ... are the
properties it spread to.
"""

from typing import NamedTuple


class Field(NamedTuple):
    """A source field: its name in the raw table, its name in the models and its Spark type."""

    name: str
    model_name: str
    type: str


DECIMAL = "decimal(38,9)"
TIMESTAMP = "timestamp_ntz"

# The fields of an extract, in source order. The misspellings come from the source system.
FIELDS = (
    Field("incidentnumber", "incident_number", "string"),
    Field("exposurenumber", "exposure_number", "int"),
    Field("id", "original_id", "string"),
    Field("address", "address", "string"),
    Field("incidentdate", "incident_date", "date"),
    Field("callnumber", "call_number", "bigint"),
    Field("alarmdttm", "alarm_dttm", TIMESTAMP),
    Field("arrivaldttm", "arrival_dttm", TIMESTAMP),
    Field("closedttm", "close_dttm", TIMESTAMP),
    Field("city", "city_name", "string"),
    Field("zipcode", "zipcode", "string"),
    Field("battalion", "battalion_name", "string"),
    Field("stationarea", "station_area", "string"),
    Field("box", "box_area", "string"),
    Field("suppressionunits", "suppression_units", "int"),
    Field("suppressionpersonnel", "suppression_personnel", "int"),
    Field("emsunits", "ems_units", "int"),
    Field("emspersonnel", "ems_personnel", "int"),
    Field("otherunits", "other_units", "int"),
    Field("otherpersonnel", "other_personnel", "int"),
    Field("firstunitonscene", "first_unit_arrived", "string"),
    Field("estimatedpropertyloss", "est_property_loss", DECIMAL),
    Field("estimatedcontentsloss", "est_contents_loss", DECIMAL),
    Field("firefatalities", "fire_fatalities", "int"),
    Field("fireinjuries", "fire_injuries", "int"),
    Field("civilianfatalities", "civilian_fatalities", "int"),
    Field("civilianinjuries", "civilian_injuries", "int"),
    Field("numberofalarms", "number_of_alarms", "int"),
    Field("primarysituation", "primary_situation", "string"),
    Field("mutualaid", "mutual_aid_response", "string"),
    Field("actiontakenprimary", "action_taken_primary", "string"),
    Field("actiontakensecondary", "action_taken_secondary", "string"),
    Field("actiontakenother", "action_taken_other", "string"),
    Field("detectoralertedoccupants", "detector_alerted_occupants", "string"),
    Field("propertyuse", "property_use", "string"),
    Field("areaoffireorigin", "area_of_fire_origin", "string"),
    Field("ignitioncause", "ignition_cause", "string"),
    Field("ignitionfactorprimary", "ignition_factor_primary", "string"),
    Field("ignitionfactorsecondary", "ignition_factor_secondary", "string"),
    Field("heatsource", "heat_source", "string"),
    Field("itemfirstignited", "item_first_ignited", "string"),
    Field(
        "humanfactorsassociatedwithignition",
        "human_factors_associated_with_ignition",
        "string",
    ),
    Field("structuretype", "structure_type", "string"),
    Field("structurestatus", "structure_status", "string"),
    Field("flooroffireorigin", "floor_of_fire_origin", "string"),
    Field("firespread", "fire_spread", "string"),
    Field("noflamespread", "no_flame_spread", DECIMAL),
    Field(
        "numberoffloorswithminimumdamage", "number_of_floors_with_minimum_damage", "int"
    ),
    Field(
        "numberoffloorswithsignificantdamage",
        "number_of_floors_with_significant_damage",
        "int",
    ),
    Field("numberoffloorswithheavydamage", "number_of_floors_with_heavy_damage", "int"),
    Field(
        "numberoffloorswithextremedamage", "number_of_floors_with_extreme_damage", "int"
    ),
    Field("detectorspresent", "detectors_present", "string"),
    Field("detectortype", "detector_type", "string"),
    Field("detectoroperation", "detector_operation", "string"),
    Field("detectoreffectiveness", "detector_effectiveness", "string"),
    Field("detectorfailurereason", "detector_failure_reason", "string"),
    Field(
        "automaticextinguishingsystempresent",
        "automatic_extinguishing_system_present",
        "string",
    ),
    Field(
        "automaticextinguishingsytemtype",
        "automatic_extinguishing_sytem_type",
        "string",
    ),
    Field(
        "automaticextinguishingsytemperfomance",
        "automatic_extinguishing_sytem_performance",
        "string",
    ),
    Field(
        "automaticextinguishingsytemfailurereason",
        "automatic_extinguishing_sytem_failure_reason",
        "string",
    ),
    Field(
        "numberofsprinklerheadsoperating", "number_of_sprinkler_heads_operating", "int"
    ),
    Field("supervisordistrict", "supervisor_district", "string"),
    Field("neighborhood_district", "neighborhood_district", "string"),
    Field("point", "geo_point", "string"),
    Field("data_as_of", "data_as_of_dttm", TIMESTAMP),
    Field("data_loaded_at", "data_loaded_at_dttm", "string"),
)

FIELD_NAMES = tuple(field.name for field in FIELDS)
FIELD_TYPES = {field.name: field.type for field in FIELDS}

# String fields that the raw table stores without trimming whitespace.
UNTRIMMED_FIELD_NAMES = (
    "automaticextinguishingsytemtype",
    "automaticextinguishingsytemperfomance",
    "automaticextinguishingsytemfailurereason",
    "data_loaded_at",
)

# The fields used by the star schema, plus the address. Change streams supply these fields.
CORE_FIELDS = (
    "incidentnumber",
    "exposurenumber",
    "id",
    "address",
    "incidentdate",
    "alarmdttm",
    "arrivaldttm",
    "closedttm",
    "city",
    "zipcode",
    "battalion",
    "stationarea",
    "suppressionunits",
    "emsunits",
    "numberofalarms",
    "primarysituation",
    "propertyuse",
    "supervisordistrict",
    "neighborhood_district",
    "point",
    "data_as_of",
    "data_loaded_at",
)

RAW_KEY = ["incidentnumber", "exposurenumber"]
FACT_KEY = ["incident_number", "exposure_number"]

# When the record was last updated in the source system.
UPDATED_AT = "data_as_of"

# When the loader wrote the raw row. The models have a column with the same name but a different
# meaning: the source's publication time, parsed from `data_loaded_at`.
LOADED_AT = "data_loaded_at_dttm"

RAW_TYPES = {**FIELD_TYPES, LOADED_AT: TIMESTAMP}
