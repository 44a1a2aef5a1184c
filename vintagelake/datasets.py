"""Definitions of the eleven modelled datasets: source files, columns, keys, validation rules and silver types."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintagelake.functions.codes import PERIODS, SERIES_ID_PATTERN
from vintagelake.functions.text import (
    as_integer,
    is_number,
    is_one_of,
    to_sql_literals,
    matches,
    quoted,
    nullify_placeholder,
)

NO_RESCUED_DATA = {"no_rescued_data": "_rescued_data IS NULL"}


@dataclass(frozen=True, eq=False)
class Dataset:
    """A source file type and the bronze and silver tables loaded from it.

    Attributes:
        file_type: the base file name; large files are split into parts named ``<file_type>.<digits>``.
        columns: the fields of the file, in order.
        key: the primary key columns of the silver table.
        formats: named SQL predicates that every row must satisfy.
        conversions: SQL expressions for the silver columns that need more than trimming.
        header_names: the name of a column in the file header, where it differs.
        nested_types: bronze types of the non-string columns.
        unstored: columns that are required in the file but not stored in bronze.
    """

    name: str
    file_type: str
    description: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    formats: Mapping[str, str]
    conversions: Mapping[str, str] = field(default_factory=dict)
    header_names: Mapping[str, str] = field(default_factory=dict)
    nested_types: Mapping[str, str] = field(default_factory=dict)
    unstored: tuple[str, ...] = ()

    @property
    def header(self) -> list[str]:
        return [self.header_names.get(column, column) for column in self.columns]

    @property
    def rules(self) -> dict[str, str]:
        return {**NO_RESCUED_DATA, **self.formats}

    @property
    def cleaned(self) -> dict[str, str]:
        """The SQL expression for each silver column of a delimited dataset."""
        return {
            column: self.conversions.get(column, f"trim({column})")
            for column in self.columns
        }

    @property
    def bronze_columns(self) -> list[str]:
        return [
            *(column for column in self.columns if column not in self.unstored),
            "_rescued_data",
            "source_file",
        ]

    @property
    def bronze_schema(self) -> str:
        """The bronze DDL schema. Values stay strings, as schema inference would turn the code ``01`` into 1."""
        return ", ".join(
            f"{quoted(name)} {self.nested_types.get(name, 'string')}"
            for name in self.bronze_columns
        )


def _make_observation_dataset(name: str, file_type: str, description: str) -> Dataset:
    return Dataset(
        name,
        file_type,
        description,
        columns=("series_id", "year", "period", "value", "footnote_codes"),
        key=("series_id", "year", "period"),
        formats={
            "series_id_format": matches("series_id", SERIES_ID_PATTERN),
            "year_format": matches("year", "[0-9]{4}"),
            "period_format": is_one_of("period", PERIODS),
            "value_numeric": is_number("value"),
        },
        conversions={
            "year": "try_cast(year AS INT)",
            "value": "try_cast(value AS DOUBLE)",
        },
    )


ALL_DATA = _make_observation_dataset(
    "all_data", "pr.data.1.AllData", "observations over the full history"
)
CURRENT_DATA = _make_observation_dataset(
    "current_data", "pr.data.0.Current", "observations of recent years"
)
OBSERVATION_DATASETS = (ALL_DATA, CURRENT_DATA)

# Regex for each lookup's code. Together they allow 10,153 codes, which bounds the size of the cleaned lookup tables.
CODE_PATTERNS = {
    "class": "[0-9]",
    "measure": "[0-9]{2}",
    "sector": "[0-9]{4}",
    "duration": "[0-9]",
    "period": "Q0[1-5]",
    "seasonal": "[SU]",
    "footnote": "[A-Z]",
}

# The column that holds each lookup's human-readable label.
LABEL_COLUMNS = {
    "class": "class_text",
    "measure": "measure_text",
    "sector": "sector_name",
    "duration": "duration_text",
    "period": "period_name",
    "seasonal": "seasonal_text",
    "footnote": "footnote_text",
}

SERIES = Dataset(
    "series",
    "pr.series",
    "descriptions of the series",
    columns=(
        "series_id",
        "sector_code",
        "class_code",
        "measure_code",
        "duration_code",
        "seasonal",
        "base_year",
        "footnote_codes",
        "begin_year",
        "begin_period",
        "end_year",
        "end_period",
    ),
    key=("series_id",),
    formats={
        "series_id_format": matches("series_id", SERIES_ID_PATTERN),
        "measure_code_format": matches("measure_code", CODE_PATTERNS["measure"]),
    },
    conversions={
        "base_year": nullify_placeholder("base_year"),
        "begin_year": as_integer("begin_year"),
        "end_year": as_integer("end_year"),
    },
)

HIERARCHY_COLUMNS = ("display_level", "selectable", "sort_sequence")
HIERARCHY_CASTS = {
    column: as_integer(column) for column in ("display_level", "sort_sequence")
}


def _make_lookup_dataset(kind: str, *columns: str, **header_names: str) -> Dataset:
    code_column = f"{kind}_code"
    return Dataset(
        kind,
        f"pr.{kind}",
        f"labels of the {kind} codes",
        columns=(code_column, *columns),
        key=(code_column,),
        formats={f"{code_column}_format": matches(code_column, CODE_PATTERNS[kind])},
        conversions=HIERARCHY_CASTS,
        header_names=header_names,
    )


LOOKUP_DATASETS = (
    _make_lookup_dataset("class", "class_text", *HIERARCHY_COLUMNS),
    _make_lookup_dataset("measure", "measure_text", *HIERARCHY_COLUMNS),
    _make_lookup_dataset("sector", "sector_name", *HIERARCHY_COLUMNS),
    _make_lookup_dataset("duration", "duration_text", *HIERARCHY_COLUMNS),
    _make_lookup_dataset("period", "period_abbr", "period_name", period_code="period"),
    _make_lookup_dataset("seasonal", "seasonal_text"),
    _make_lookup_dataset("footnote", "footnote_text"),
)

# The fields of a population record, as the API lists them in a snapshot's "columns".
POPULATION_FIELDS = ("Nation ID", "Nation", "Year", "Population")

POPULATION = Dataset(
    "population",
    "population",
    "yearly populations of nations",
    columns=("annotations", "columns", "data", "page"),
    key=("nation_id", "year"),
    formats={
        "has_data": "size(data) > 0",
        "expected_columns": f"sort_array(columns) = sort_array(array({to_sql_literals(POPULATION_FIELDS)}))",
    },
    nested_types={
        "annotations": "map<string,string>",
        "columns": "array<string>",
        "data": "array<map<string,string>>",
        "page": "map<string,string>",
    },
)

DELIMITED_DATASETS = (*OBSERVATION_DATASETS, SERIES, *LOOKUP_DATASETS)
DATASETS = (*DELIMITED_DATASETS, POPULATION)
DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}


def extract_file_type(file_name: Column | str = "file_name") -> Column:
    """Return the file name without its trailing part number."""
    return F.regexp_replace(file_name, r"\.[0-9]+\z", "")


def is_dataset_file(
    datasets: Sequence[Dataset], file_name: Column | str = "file_name"
) -> Column:
    """Check whether a file belongs to one of ``datasets``, ignoring any part number."""
    return extract_file_type(file_name).isin(
        [dataset.file_type for dataset in datasets]
    )


def resolve_dataset(file_name: Column | str = "file_name") -> Column:
    """Return a struct with the ``name`` and expected ``header`` of a file's dataset, or null if it is unmodelled."""
    entries = ", ".join(
        f"'{dataset.file_type}', struct('{dataset.name}' AS name, array({to_sql_literals(dataset.header)}) AS header)"
        for dataset in DELIMITED_DATASETS
    )
    return F.try_element_at(F.expr(f"map({entries})"), extract_file_type(file_name))
