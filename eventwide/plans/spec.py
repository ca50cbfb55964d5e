"""The settings a job runs with, as one immutable value.

Settings tables are small and fixed (one row per configured variable,
rename or attribute column), so they are read onto the driver once and
handed to the operators as plain Python values.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class VariableSetting:
    name: str
    type: str
    parse_format: str | None = None
    use: bool | None = None


@dataclass(frozen=True)
class ColumnSetting:
    name: str
    type: str
    parse_format: str | None = None
    use: bool | None = None
    hash: bool | None = None


KNOWN_TYPES = ("boolean", "integer", "long", "double", "date", "timestamp")


def normalize_type(name: str | None) -> str:
    """``float`` means double; unknown type names mean string."""
    if name == "float":
        return "double"
    return name if name in KNOWN_TYPES else "string"


@dataclass(frozen=True)
class Spec:
    """What a processing job does besides its fixed steps.

    A missing ``use`` flag means the variable or column is kept.  Giving
    both ``variable_names`` and ``json_keys`` makes the spec complete: jobs
    then skip the discovery pass over the log.

    ``event_steps`` are the user's own steps on the events, run before latest
    values are chosen; ``table_steps`` run on the typed table.  Each is a
    function of a DataFrame or a pair of one and its keyword arguments.
    """

    variables: tuple[VariableSetting, ...] = ()
    renames: tuple[tuple[str | None, str | None], ...] = ()
    columns: tuple[ColumnSetting, ...] = ()
    level: str = "process"
    definition_id: str | None = None
    query: str | None = None
    marker: str | None = None
    revisions: bool = True
    stateless: bool = False
    prediction_variables: tuple[str, ...] = ()
    json_keys: tuple[tuple[str, str], ...] | None = None
    variable_names: tuple[str, ...] | None = None
    event_steps: tuple = ()
    table_steps: tuple = ()

    def with_(self, **kw) -> "Spec":
        return replace(self, **kw)

    @property
    def excluded_variables(self) -> list[str]:
        return [v.name for v in self.variables if v.use is False]

    @property
    def removed_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.use is False]

    @property
    def hashed_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.hash is True]

    def variable_type(self, name: str) -> tuple[str, str | None] | None:
        for v in self.variables:
            if v.name == name:
                return normalize_type(v.type), v.parse_format
        return None

    def column_type(self, name: str) -> tuple[str, str | None] | None:
        for c in self.columns:
            if c.name == name:
                return normalize_type(c.type), c.parse_format
        return None

    @classmethod
    def from_tables(cls, var_settings: DataFrame | None = None, name_map: DataFrame | None = None,
                    column_settings: DataFrame | None = None, **kw) -> "Spec":
        """A spec from the three settings tables (each small and fixed)."""
        variables = ()
        if var_settings is not None:
            variables = tuple(
                VariableSetting(r["variable_name"], r["variable_type"], r["parse_format"], r["use_variable"])
                for r in var_settings.collect())
        renames = ()
        if name_map is not None:
            renames = tuple((r["old_name"], r["new_name"]) for r in name_map.collect())
        columns = ()
        if column_settings is not None:
            columns = tuple(
                ColumnSetting(r["column_name"], r["column_type"], r["parse_format"], r["use_column"],
                              r["hash_column"])
                for r in column_settings.collect())
        return cls(variables=variables, renames=renames, columns=columns, **kw)
