"""Table specifications: schema, named rules, key, foreign keys, defaults and a serial column."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

from ..operators.rules import Rule


@dataclass(frozen=True)
class ForeignKey:
    """``column`` must equal some ``parent.parent_column`` exactly; null passes."""

    name: str
    column: str
    parent: str
    parent_column: str

    def to_json(self) -> dict:
        return {"name": self.name, "column": self.column, "parent": self.parent, "parent_column": self.parent_column}


@dataclass(frozen=True)
class TableSpec:
    """What a published snapshot of a table must satisfy, kept with the table in the catalog."""

    name: str
    schema: T.StructType
    rules: tuple[Rule, ...] = ()
    key: tuple[str, ...] = ()
    key_rule: str = "duplicate_key"
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    serial: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def rule(self, name: str) -> Rule:
        for r in self.rules:
            if r.name == name:
                return r
        raise KeyError(f"{self.name} has no rule {name!r}")

    def with_rules(self, rules: Sequence[Rule]) -> "TableSpec":
        names = {r.name for r in self.rules}
        clash = [r.name for r in rules if r.name in names]
        if clash:
            raise ValueError(f"{self.name} already has rules {clash}")
        return replace(self, rules=self.rules + tuple(rules))

    def without_rule(self, name: str) -> "TableSpec":
        self.rule(name)
        return replace(self, rules=tuple(r for r in self.rules if r.name != name))

    def with_column(self, column: T.StructField, rules: Sequence[Rule] = ()) -> "TableSpec":
        if column.name in self.columns:
            raise ValueError(f"{self.name} already has column {column.name!r}")
        return replace(self, schema=T.StructType(self.schema.fields + [column])).with_rules(rules)

    def without_column(self, column: str) -> "TableSpec":
        """Drop a column and, as ``CASCADE`` does, every rule, key and default that reads it."""
        if column not in self.columns:
            raise ValueError(f"{self.name} has no column {column!r}")
        return replace(
            self,
            schema=T.StructType([f for f in self.schema.fields if f.name != column]),
            rules=tuple(r for r in self.rules if column not in r.columns),
            key=() if column in self.key else self.key,
            foreign_keys=tuple(fk for fk in self.foreign_keys if fk.column != column),
            defaults={k: v for k, v in self.defaults.items() if k != column},
            serial=None if self.serial == column else self.serial,
        )

    def to_json(self) -> str:
        return json.dumps({
            "name": self.name,
            "schema": json.loads(self.schema.json()),
            "rules": [r.to_json() for r in self.rules],
            "key": list(self.key),
            "key_rule": self.key_rule,
            "foreign_keys": [fk.to_json() for fk in self.foreign_keys],
            "defaults": dict(self.defaults),
            "serial": self.serial,
        }, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "TableSpec":
        d = json.loads(text)
        return TableSpec(
            name=d["name"],
            schema=T.StructType.fromJson(d["schema"]),
            rules=tuple(Rule.from_json(r) for r in d["rules"]),
            key=tuple(d["key"]),
            key_rule=d["key_rule"],
            foreign_keys=tuple(ForeignKey(**fk) for fk in d["foreign_keys"]),
            defaults=d["defaults"],
            serial=d["serial"],
        )
