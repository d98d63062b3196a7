"""A namespace of published tables with all-or-nothing snapshots.

Spark's Parquet tables accept no ``UPDATE``, ``DELETE`` or constraint clauses, so every change
is a new snapshot: written to a fresh folder no reader sees, validated from the written files
(every rule in one pass, the key and foreign keys with one shuffle each), and only then made
current with ``ALTER TABLE ... SET LOCATION``. A rejected snapshot leaves the table and its
readers untouched. The table's spec (rules, key, foreign keys, defaults, serial high-water
mark) lives in the catalog as table properties, next to the data it governs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.rules import Rule, broken_rules, key_conflicts, orphan_keys, quote
from ..session import run_folder
from .spec import TableSpec

SPEC_PROPERTY = "ledgerflow.spec"
VERSION_PROPERTY = "ledgerflow.version"
HIGH_WATER_PROPERTY = "ledgerflow.serial_high_water"
MATVIEW_PROPERTY = "ledgerflow.matview_sql"
LAYOUT_PROPERTY = "ledgerflow.clustered_by"


class RuleViolation(Exception):
    """A snapshot broke its table's rules; nothing was published."""

    def __init__(self, table: str, sample: list):
        self.table = table
        self.sample = sample
        super().__init__(f"{table}: snapshot rejected, e.g. {sample[:5]}")


@dataclass(frozen=True)
class Snapshot:
    """A table state in its own folder. ``new_entry``: its catalog entry is made anew."""

    spec: TableSpec
    path: str
    properties: dict[str, str]
    new_entry: bool


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in order, cast to their types (strict under ANSI)."""
    return df.select(*[F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Tables, views and stored results of one namespace (a Spark database) in a shared folder."""

    def __init__(self, spark: SparkSession, namespace: str, location: str | None = None):
        self.spark = spark
        self.namespace = namespace
        self.location = location or run_folder(spark, namespace)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(namespace)} LOCATION {sql_literal(self.location)}")

    # ----------------------------------------------------------------- names
    def fqn(self, name: str) -> str:
        return f"{quote(self.namespace)}.{quote(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.fqn(name))

    def properties(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.fqn(name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def spec(self, name: str) -> TableSpec:
        return TableSpec.from_json(self.properties(name)[SPEC_PROPERTY])

    def high_water(self, name: str) -> int:
        return int(self.properties(name).get(HIGH_WATER_PROPERTY, "0"))

    def table_names(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.namespace) if t.tableType != "VIEW"]

    def view_names(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.namespace) if t.tableType == "VIEW"]

    def referencing(self, name: str) -> list[str]:
        """Tables whose foreign keys point at ``name``."""
        out = []
        for other in self.table_names():
            props = self.properties(other)
            if SPEC_PROPERTY in props and any(fk.parent == name for fk in TableSpec.from_json(props[SPEC_PROPERTY]).foreign_keys):
                out.append(other)
        return out

    # ------------------------------------------------------------ validation
    def violations(self, spec: TableSpec, df: DataFrame, parents: dict[str, DataFrame] | None = None) -> DataFrame:
        """(rule_name, row) pairs for every rule the rows break: row rules, key, foreign keys."""
        parents = parents or {}
        row_json = F.to_json(F.struct(*[F.col(quote(c)) for c in df.columns]))
        parts = [df.select(F.explode(broken_rules(spec.rules)).alias("rule_name"), row_json.alias("row"))]
        if spec.key:
            conflicts = key_conflicts(df, spec.key)
            parts.append(conflicts.select(F.lit(spec.key_rule).alias("rule_name"),
                                          F.to_json(F.struct(*[F.col(quote(k)) for k in spec.key])).alias("row")))
        for fk in spec.foreign_keys:
            parent = parents.get(fk.parent)
            if parent is None:
                parent = self.table(fk.parent)
            orphans = orphan_keys(df, fk.column, parent, fk.parent_column)
            parts.append(orphans.select(F.lit(fk.name).alias("rule_name"),
                                        F.to_json(F.struct(F.col(quote(fk.column)))).alias("row")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def check(self, spec: TableSpec, df: DataFrame, parents: dict[str, DataFrame] | None = None) -> None:
        sample = self.violations(spec, df, parents).limit(20).collect()
        if sample:
            raise RuleViolation(spec.name, [tuple(r) for r in sample])

    # ------------------------------------------------------------ publishing
    def _snapshot_path(self, name: str, version: int) -> str:
        return f"{self.location}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"

    def _write_snapshot(self, name: str, df: DataFrame, spec: TableSpec, version: int,
                        layout: Sequence[str] | None = None) -> tuple[str, DataFrame]:
        path = self._snapshot_path(name, version)
        data = conform(df, spec.schema)
        if layout:
            cols = [F.col(quote(c)) for c in layout]
            data = data.repartitionByRange(*cols).sortWithinPartitions(*cols)
        data.write.mode("errorifexists").parquet(path)
        return path, self.spark.read.schema(spec.schema).parquet(path)

    def _serial_mark(self, spec: TableSpec, rows: DataFrame, earlier: str = "0") -> dict[str, str]:
        """The highest serial id issued so far, as a table property; it never falls."""
        if not spec.serial:
            return {}
        return {HIGH_WATER_PROPERTY: str(max(int(earlier), rows.agg(F.max(quote(spec.serial))).first()[0] or 0))}

    def _set_properties(self, name: str, props: dict[str, str]) -> None:
        body = ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in props.items())
        self.spark.sql(f"ALTER TABLE {self.fqn(name)} SET TBLPROPERTIES ({body})")

    def _register(self, spec: TableSpec, path: str, props: dict[str, str], replace_entry: bool) -> None:
        if replace_entry:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.fqn(spec.name)}")
        ddl = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in spec.schema.fields)
        body = ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in props.items())
        self.spark.sql(f"CREATE TABLE {self.fqn(spec.name)} ({ddl}) USING parquet "
                       f"LOCATION {sql_literal(path)} TBLPROPERTIES ({body})")

    def create_table(self, spec: TableSpec, rows: DataFrame | None = None, if_not_exists: bool = True,
                     validate: bool = True) -> DataFrame:
        """``CREATE TABLE [IF NOT EXISTS]``: an empty (or given, validated) first snapshot."""
        if self.exists(spec.name):
            if if_not_exists:
                return self.table(spec.name)
            raise AnalysisException(f"table {self.fqn(spec.name)} already exists")
        if rows is None:
            rows = self.spark.createDataFrame([], spec.schema)
        first = self._first_snapshot(spec, rows, validate)
        self._register(spec, first.path, first.properties, replace_entry=False)
        return self.table(spec.name)

    def replace(self, spec: TableSpec, rows: DataFrame, validate: bool = True) -> DataFrame:
        """``CREATE OR REPLACE TABLE``: schema and rows replaced, visible only once written and checked."""
        if self.exists(spec.name):
            return self.publish(spec.name, rows, spec, validate=validate)
        return self.create_table(spec, rows, validate=validate)

    def drop_table(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.fqn(name)}")

    def publish(self, name: str, df: DataFrame, spec: TableSpec | None = None, validate: bool = True,
                extra_properties: dict[str, str] | None = None, changed: Sequence[str] | None = None) -> DataFrame:
        """Replace ``name``'s contents with ``df``, all or nothing.

        The new rows are written once, then checked from the written files against the
        table's rules, key and foreign keys, and against the foreign keys of tables that
        reference this one. Only a clean snapshot becomes current.

        ``changed`` names the only columns whose values differ from the current snapshot
        (``()`` when rows were only removed). Rules that read none of them, and the key and
        foreign-key checks when their columns are untouched, cannot fail and are skipped;
        the check of referencing tables always runs.
        """
        self._make_current(self._next_snapshot(name, df, spec, validate, extra_properties, changed))
        return self.table(name)

    def replace_together(self, tables: Sequence[tuple[TableSpec, DataFrame]]) -> None:
        """``CREATE OR REPLACE TABLE`` for several tables: all are replaced, or none.

        Every snapshot is written and checked before the first one becomes current, so a load
        that fails changes nothing. The catalog switches table by table, which takes moments; if
        a switch fails, the tables switched before it go back to their earlier snapshots.
        """
        earlier = {spec.name: self._current_snapshot(spec.name) for spec, _ in tables if self.exists(spec.name)}
        ready = []
        for spec, rows in tables:
            if spec.name in earlier:
                ready.append(self._next_snapshot(spec.name, rows, spec))
            else:
                ready.append(self._first_snapshot(spec, rows))
        switched = []
        try:
            for snapshot in ready:
                switched.append(snapshot.spec.name)
                self._make_current(snapshot)
        except Exception:
            for name in switched:
                if name in earlier:
                    self._make_current(earlier[name])
                else:
                    self.drop_table(name)
            raise

    def _current_snapshot(self, name: str) -> Snapshot:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.fqn(name)}").filter("col_name = 'Location'").first()
        props = {k: v for k, v in self.properties(name).items() if k.startswith("ledgerflow.")}
        return Snapshot(TableSpec.from_json(props[SPEC_PROPERTY]), details["data_type"], props, new_entry=True)

    def _first_snapshot(self, spec: TableSpec, rows: DataFrame, validate: bool = True) -> Snapshot:
        path, snap = self._write_snapshot(spec.name, rows, spec, 1)
        if validate:
            self.check(spec, snap)
        return Snapshot(spec, path, {SPEC_PROPERTY: spec.to_json(), VERSION_PROPERTY: "1", **self._serial_mark(spec, snap)}, new_entry=True)

    def _next_snapshot(self, name: str, df: DataFrame, spec: TableSpec | None = None, validate: bool = True,
                       extra_properties: dict[str, str] | None = None, changed: Sequence[str] | None = None) -> Snapshot:
        """The table's next state, written and checked but not current yet; see :meth:`publish`."""
        props = self.properties(name)
        old_spec = TableSpec.from_json(props[SPEC_PROPERTY])
        spec = spec or old_spec
        version = int(props.get(VERSION_PROPERTY, "1")) + 1
        layout = props.get(LAYOUT_PROPERTY)
        path, snap = self._write_snapshot(name, df, spec, version, layout.split(",") if layout else None)
        # Referencing rows can only lose their parent when rows go or the parent's key changes.
        def parent_key_may_move(column: str) -> bool:
            return changed is None or not changed or spec != old_spec or column in changed

        if validate:
            self.check(narrowed(spec, changed) if changed is not None and spec == old_spec else spec, snap)
            for child in self.referencing(name):
                child_spec = self.spec(child)
                for fk in child_spec.foreign_keys:
                    if fk.parent == name and parent_key_may_move(fk.parent_column):
                        sample = orphan_keys(self.table(child), fk.column, snap, fk.parent_column).limit(20).collect()
                        if sample:
                            raise RuleViolation(child, [(fk.name, tuple(r)) for r in sample])
        new_props = {SPEC_PROPERTY: spec.to_json(), VERSION_PROPERTY: str(version)}
        if changed is None or spec != old_spec or spec.serial in changed:  # else no id is new
            new_props |= self._serial_mark(spec, snap, props.get(HIGH_WATER_PROPERTY, "0"))
        new_props.update(extra_properties or {})
        if spec.schema != old_spec.schema:
            new_props = {k: v for k, v in props.items() if k.startswith("ledgerflow.")} | new_props
        return Snapshot(spec, path, new_props, new_entry=spec.schema != old_spec.schema)

    def _make_current(self, snapshot: Snapshot) -> None:
        name = snapshot.spec.name
        if snapshot.new_entry:
            self._register(snapshot.spec, snapshot.path, snapshot.properties, replace_entry=True)
            self._drop_broken_views()
        else:
            self.spark.sql(f"ALTER TABLE {self.fqn(name)} SET LOCATION {sql_literal(snapshot.path)}")
            self._set_properties(name, snapshot.properties)
            self.spark.catalog.refreshTable(f"{self.namespace}.{name}")

    def append(self, name: str, rows: DataFrame, validate: bool = True) -> DataFrame:
        """``INSERT INTO``: add rows to the current snapshot, all or nothing; returns the added rows.

        The new rows are staged and checked on their own: row rules, foreign keys, and the key
        both among themselves and against the table (a semi-join on the key, not a re-check of
        every old row). They are then added with ``insertInto``, a single job commit, so old
        files are never rewritten.
        """
        spec = self.spec(name)
        staged_path = f"{self.location}/_append/{name}-{uuid.uuid4().hex[:8]}"
        conform(rows, spec.schema).write.parquet(staged_path)
        staged = self.spark.read.schema(spec.schema).parquet(staged_path)
        if validate:
            self.check(replace_spec(spec, key=()), staged)
            if spec.key:
                keys = [quote(k) for k in spec.key]
                clash = staged.select(*keys).join(self.table(name).select(*keys), list(spec.key), "left_semi")
                sample = key_conflicts(staged, spec.key).select(*keys).unionByName(clash).limit(20).collect()
                if sample:
                    raise RuleViolation(name, [(spec.key_rule, tuple(r)) for r in sample])
        staged.write.insertInto(self.fqn(name))
        if spec.serial:
            self.bump_high_water(name, staged.agg(F.max(quote(spec.serial))).first()[0] or 0)
        self.spark.catalog.refreshTable(f"{self.namespace}.{name}")
        return staged

    # --------------------------------------------------------------- schema
    def add_rules(self, name: str, rules: Sequence[Rule], key: str) -> DataFrame:
        """``ALTER TABLE ADD CHECK``: judge every current row; add all rules only if none breaks.

        Returns the (rule_name, key) pairs of breaking rows, empty when the rules were added.
        Deciding reads until the first breaking row; nothing is collected.
        """
        spec = self.spec(name)
        current = self.table(name)
        broken = (current.select(F.col(quote(key)), F.explode(broken_rules(rules)).alias("rule_name"))
                         .select("rule_name", quote(key)))
        if broken.isEmpty():
            self._set_properties(name, {SPEC_PROPERTY: spec.with_rules(rules).to_json()})
        return broken

    def drop_rule(self, name: str, rule_name: str) -> None:
        """``ALTER TABLE DROP CONSTRAINT``: remove a rule by name, without reading rows."""
        self._set_properties(name, {SPEC_PROPERTY: self.spec(name).without_rule(rule_name).to_json()})

    def add_column(self, name: str, column: T.StructField, rules: Sequence[Rule] = ()) -> DataFrame:
        """``ALTER TABLE ADD COLUMN``: old rows get null; the column's rules join the spec."""
        spec = self.spec(name).with_column(column, rules)
        current = self.table(name)
        return self.publish(name, current.withColumn(column.name, F.lit(None).cast(column.dataType)), spec)

    def drop_column(self, name: str, column: str) -> DataFrame:
        """``ALTER TABLE DROP COLUMN ... CASCADE``: drops the column's rules and the views reading it."""
        spec = self.spec(name).without_column(column)
        return self.publish(name, self.table(name).drop(column), spec)

    def _drop_broken_views(self) -> list[str]:
        dropped = []
        for view in self.view_names():
            try:
                self.spark.table(self.fqn(view)).schema
            except AnalysisException:
                self.spark.sql(f"DROP VIEW IF EXISTS {self.fqn(view)}")
                dropped.append(view)
        return dropped

    # ---------------------------------------------------------------- views
    def create_view(self, name: str, sql: str) -> DataFrame:
        """``CREATE OR REPLACE VIEW``: a live query over the namespace's current snapshots."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.fqn(name)} AS {sql}")
        return self.table(name)

    def materialize(self, name: str, sql: str) -> DataFrame:
        """Store a query's result as a table; creating it again replaces it."""
        result = self.spark.sql(sql)
        spec = TableSpec(name=name, schema=result.schema)
        if self.exists(name):
            return self.publish(name, result, spec, extra_properties={MATVIEW_PROPERTY: sql})
        self.create_table(spec, result, validate=False)
        self._set_properties(name, {MATVIEW_PROPERTY: sql})
        return self.table(name)

    def refresh(self, name: str) -> DataFrame:
        """Recompute a stored result in full from its query."""
        sql = self.properties(name)[MATVIEW_PROPERTY]
        return self.publish(name, self.spark.sql(sql), validate=False)

    # --------------------------------------------------------------- layout
    def cluster_by(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Lay the table out range-partitioned and sorted by ``columns``.

        Parquet row-group min/max statistics then let a key lookup skip most files and row
        groups; results are unchanged.
        """
        self._set_properties(name, {LAYOUT_PROPERTY: ",".join(columns)})
        return self.publish(name, self.table(name), validate=False)

    # ------------------------------------------------------------- emptying
    def truncate(self, name: str, cascade: bool = False) -> list[str]:
        """``TRUNCATE [CASCADE]``: empty the table and, with cascade, every table referencing it.

        Without cascade, a table that other non-empty tables reference is refused.
        """
        order: list[str] = []
        pending = [name]
        while pending:
            t = pending.pop()
            if t in order:
                continue
            order.append(t)
            children = self.referencing(t)
            if children and not cascade:
                nonempty = [c for c in children if not self.table(c).isEmpty()]
                if nonempty:
                    raise RuleViolation(t, [("referenced by", c) for c in nonempty])
            pending.extend(children if cascade else [])
        for t in reversed(order):
            self.publish(t, self.spark.createDataFrame([], self.spec(t).schema), validate=False)
        return order

    # ---------------------------------------------------------------- serial
    def bump_high_water(self, name: str, value: int) -> None:
        self._set_properties(name, {HIGH_WATER_PROPERTY: str(max(value, self.high_water(name)))})


def replace_spec(spec: TableSpec, **changes) -> TableSpec:
    from dataclasses import replace

    return replace(spec, **changes)


def narrowed(spec: TableSpec, changed: Sequence[str]) -> TableSpec:
    """The part of ``spec`` that a change to only the ``changed`` columns can break."""
    from dataclasses import replace

    touched = set(changed)
    return replace(
        spec,
        rules=tuple(r for r in spec.rules if touched & set(r.columns)),
        key=spec.key if touched & set(spec.key) else (),
        foreign_keys=tuple(fk for fk in spec.foreign_keys if fk.column in touched),
    )
