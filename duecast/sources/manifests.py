"""Feature manifests: the ordered list of a model's inputs, and the type of each feature.

They are stored either as two CSV files, with the headers `variables` and `variables,Type`, or as numbered
rows in the `feature_manifest` table.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecast.sources.csv_files import write_csv
from duecast.sources.metadata import collect_at_most, create_small_df

NUMERICAL = "Numerical"
CATEGORICAL = "Categorical"
OTHERS = "Others"

TYPES_LIST_NAME = "TYPES"
INPUTS_FILE = "inputs.csv"
INPUTS_SCHEMA = "variables string"
TYPES_FILE = "types.csv"
TYPES_SCHEMA = "variables string, Type string"
MAX_LINES = 100_000

TypeLine = tuple[str, str | None]


@dataclass(frozen=True)
class Manifest:
    """A model's ordered input features and the (feature, type) entries that assign their types."""

    inputs: tuple[str, ...] = ()
    type_lines: tuple[TypeLine, ...] = ()

    @classmethod
    def numerical(cls, inputs: Iterable[str]) -> "Manifest":
        """Build a manifest in which every input is numerical."""
        inputs = tuple(inputs)
        return cls(inputs, tuple((name, NUMERICAL) for name in inputs))

    @cached_property
    def _lines(self) -> frozenset[TypeLine]:
        return frozenset(self.type_lines)

    def role(self, feature: str) -> str:
        """Return the type that determines how a feature is cleaned. Matching is exact; categorical takes precedence."""
        return next(
            (
                role
                for role in (CATEGORICAL, NUMERICAL)
                if (feature, role) in self._lines
            ),
            OTHERS,
        )

    def having_role(self, role: str, features: Iterable[str]) -> list[str]:
        """Filter `features` to those of type `role`, preserving order."""
        return [feature for feature in features if self.role(feature) == role]

    def spelt_like(self, names: Iterable[str]) -> "Manifest":
        """Return a copy in which features that match `names` case-insensitively use the casing in `names`."""
        canonical_names = {name.lower(): name for name in names}
        return Manifest(
            tuple(canonical_names.get(name.lower(), name) for name in self.inputs),
            tuple(
                (canonical_names.get(name.lower(), name), role)
                for name, role in self.type_lines
            ),
        )

    def ignoring_case(self) -> "Manifest":
        """Return a copy in which each type entry uses the casing of the input it matches case-insensitively."""
        return self.spelt_like(self.inputs)

    def minding_case(self) -> "Manifest":
        """Return a copy without the type entries whose names differ from an input only by case."""
        pairs = zip(self.type_lines, self.ignoring_case().type_lines)
        return Manifest(
            self.inputs,
            tuple(line for line, normalized_line in pairs if line == normalized_line),
        )

    @property
    def distinct_inputs(self) -> list[str]:
        """The deduplicated inputs, in order of first occurrence."""
        return list(dict.fromkeys(self.inputs))


def manifest_from_table(
    manifest_df: DataFrame, model_name: str | None = None
) -> Manifest:
    """Build a model's manifest from the `feature_manifest` table, with only the types if no model is given."""
    filtered_df = manifest_df.filter(
        F.col("list_name").isin(TYPES_LIST_NAME, model_name or TYPES_LIST_NAME)
    )
    rows = sorted(
        collect_at_most(filtered_df, MAX_LINES, "The feature manifest"),
        key=lambda row: row.line_no,
    )
    return Manifest(
        inputs=tuple(row.variables for row in rows if row.list_name == model_name),
        type_lines=tuple(
            (row.variables, row.var_type)
            for row in rows
            if row.list_name == TYPES_LIST_NAME
        ),
    )


def _write_manifest_lines(
    spark: SparkSession, lines: Iterable[Sequence], schema: str, path: str
) -> None:
    lines_df = create_small_df(
        spark,
        [(line_no, *line) for line_no, line in enumerate(lines)],
        f"line_no int, {schema}",
    )
    write_csv(
        lines_df.coalesce(1).sortWithinPartitions("line_no").drop("line_no"), path
    )


def _read_manifest_lines(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """Read the rows of a single CSV file in order. Columns are resolved by name, so extra columns are ignored."""
    lines_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    if len(lines_df.inputFiles()) != 1:
        raise ValueError(
            f"A manifest must be a single file, since its line order matters: {path}"
        )
    return collect_at_most(lines_df.to(StructType.fromDDL(schema)), MAX_LINES, path)


def write_input_list(
    spark: SparkSession, inputs: Iterable[str], model_dir: str
) -> None:
    """Write the ordered input list to a model directory."""
    _write_manifest_lines(
        spark, [(name,) for name in inputs], INPUTS_SCHEMA, f"{model_dir}/{INPUTS_FILE}"
    )


def write_feature_types(
    spark: SparkSession, type_lines: Iterable[TypeLine], model_dir: str
) -> None:
    """Write the feature types to a model directory."""
    _write_manifest_lines(spark, type_lines, TYPES_SCHEMA, f"{model_dir}/{TYPES_FILE}")


def read_manifest_csv(
    spark: SparkSession, inputs_path: str, types_path: str
) -> Manifest:
    """Read a manifest from its two CSV files. Each path is a file or a directory containing a single file."""
    return Manifest(
        inputs=tuple(
            name or ""
            for (name,) in _read_manifest_lines(spark, inputs_path, INPUTS_SCHEMA)
        ),
        type_lines=tuple(
            (name or "", role)
            for name, role in _read_manifest_lines(spark, types_path, TYPES_SCHEMA)
        ),
    )


def save_manifest(spark: SparkSession, manifest: Manifest, model_dir: str) -> None:
    """Write both manifest CSV files to a model directory."""
    write_input_list(spark, manifest.inputs, model_dir)
    write_feature_types(spark, manifest.type_lines, model_dir)


def load_manifest(spark: SparkSession, model_dir: str) -> Manifest:
    """Read both manifest CSV files from a model directory."""
    return read_manifest_csv(
        spark, f"{model_dir}/{INPUTS_FILE}", f"{model_dir}/{TYPES_FILE}"
    )
