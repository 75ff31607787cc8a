"""Daily runs and multi-day backfills through the raw, staging and production layers."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from itertools import batched
from typing import Any

from hooplake.errors import InvalidDefinitionError
from hooplake.functions.dates import days_between, parse_run_date
from hooplake.operators.merge import MAX_DELIVERIES
from hooplake.operators.shapes import union_all
from hooplake.plans.entities import ENTITIES, Entity
from hooplake.plans.layers import PROD, RAW, STAGING
from hooplake.plans.production import MergeReport, merge_run_date, merge_run_dates
from hooplake.plans.raw import load_raw_layer, read_export
from hooplake.plans.templates import SqlEntity, resolve_identifier
from hooplake.session import run_concurrently
from hooplake.sources.exports import EXPORT_NAMES
from hooplake.sources.landing import Landing
from hooplake.sources.scratch import materialize, create_work_folder
from hooplake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AnyEntity = Entity | SqlEntity


@dataclass
class BackfillReport:
    """The dates a backfill loaded, and the reason for each date it skipped."""

    loaded: list[date] = field(default_factory=list)
    skipped: dict[date, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Pipeline:
    """Defines the exports a run loads and the entities it builds from them.

    Tables within a layer are built concurrently, and each layer finishes before the next begins.
    A ``strict`` pipeline fails on ambiguous keys instead of quarantining their rows.
    """

    exports: tuple[str, ...] = EXPORT_NAMES
    entities: tuple[AnyEntity, ...] = ENTITIES
    strict: bool = False

    def __post_init__(self) -> None:
        if len({entity.name for entity in self.entities}) < len(self.entities):
            raise InvalidDefinitionError("two entities have the same name")
        for entity in self.entities:
            if unknown := [
                name
                for name, export in self._exports_of(entity).items()
                if export is None
            ]:
                raise InvalidDefinitionError(
                    f"{entity.name} reads {', '.join(unknown)}, which the pipeline does not load"
                )

    @classmethod
    def only(cls, entity: Entity) -> Pipeline:
        """Create a pipeline for a single entity and its source export."""
        return cls(entity.sources, (entity,))

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Pipeline:
        """Create a pipeline from settings keyed by field name, plus ``key_bits``; all are optional.

        Each entity is either a built-in entity's name or a mapping with ``name``, ``key`` and ``template``.
        """
        settings = dict(settings)
        key_bits = settings.pop("key_bits", 32)
        builtin_entities = {
            entity.name: replace(entity, key_bits=key_bits) for entity in ENTITIES
        }
        try:
            entities = tuple(
                (
                    builtin_entities[entry]
                    if isinstance(entry, str)
                    else SqlEntity(**entry)
                )
                for entry in settings.pop("entities", builtin_entities)
            )
            return cls(
                tuple(settings.pop("exports", EXPORT_NAMES)), entities, **settings
            )
        except (KeyError, TypeError) as error:
            raise InvalidDefinitionError(
                f"the pipeline settings cannot be used: {error}"
            ) from error

    def run(
        self,
        run_date: date | str,
        landing: Landing,
        warehouse: Warehouse,
        resume: bool = False,
    ) -> list[MergeReport]:
        """Load one run date from its landing files through to the production tables.

        A malformed date or a missing file fails the run before anything is written, and rerunning
        a date is always safe. With ``resume``, tables already built from their current input are
        skipped, so an interrupted run continues where it stopped.
        """
        day = parse_run_date(run_date)
        load_raw_layer(day, landing, warehouse, self.exports, resume)
        self.stage(day, warehouse, resume)
        return self.merge(day, warehouse, resume)

    def stage(self, day: date, warehouse: Warehouse, resume: bool = False) -> None:
        """Rebuild each entity's staging table from the raw tables."""
        tasks = [
            partial(self._stage_one, entity, day, warehouse, resume)
            for entity in self.entities
        ]
        run_concurrently(warehouse.spark, tasks)

    def merge(
        self, day: date, warehouse: Warehouse, resume: bool = False
    ) -> list[MergeReport]:
        """Merge each entity's staging table into production and return a report for each merge performed."""
        tasks = [
            partial(self._merge_one, entity, day, warehouse, resume)
            for entity in self.entities
        ]
        return [report for report in run_concurrently(warehouse.spark, tasks) if report]

    def backfill(
        self, start: date | str, end: date | str, landing: Landing, warehouse: Warehouse
    ) -> BackfillReport:
        """Load every date from ``start`` to ``end`` that has a complete delivery, oldest first.

        The result is the same as running each date in turn. Raw and staging retain only the last date, so
        earlier dates are merged directly from their files into production, up to a month per merge. A strict
        pipeline runs each date separately, so a rejected merge leaves all earlier dates loaded.
        """
        report = BackfillReport()
        available_dates = set(landing.run_dates())
        for day in days_between(parse_run_date(start), parse_run_date(end)):
            if day not in available_dates:
                report.skipped[day] = "no files"
            elif missing := landing.missing(day, self.exports):
                report.skipped[day] = f"missing {', '.join(missing)}"
            else:
                report.loaded.append(day)
        for day, reason in report.skipped.items():
            log.warning("skipped %s: %s", day, reason)

        catch_up_dates = [] if self.strict else report.loaded[:-1]
        for days in batched(catch_up_dates, MAX_DELIVERIES):
            tasks = [
                partial(self._catch_up, entity, days, landing, warehouse)
                for entity in self.entities
            ]
            run_concurrently(warehouse.spark, tasks)
        for day in report.loaded[len(catch_up_dates) :]:
            self.run(day, landing, warehouse)
        return report

    def _exports_of(self, entity: AnyEntity) -> dict[str, str | None]:
        """Map each of the entity's source tables to its export."""
        return {name: resolve_identifier(name, self.exports) for name in entity.sources}

    def _stage_one(
        self, entity: AnyEntity, day: date, warehouse: Warehouse, resume: bool
    ) -> None:
        sources = {
            name: warehouse.table(f"{RAW}.{export}")
            for name, export in self._exports_of(entity).items()
        }
        target = warehouse.table(f"{STAGING}.{entity.name}")
        origin = " ".join(
            [*(source.state() for source in sources.values()), entity.recipe]
        )
        if not (resume and target.came_from(origin)):
            staged_df = entity.stage_day(
                day, {name: source.read_run(day) for name, source in sources.items()}
            )
            target.replace(staged_df, run_dates=[day], origin=origin)

    def _merge_one(
        self, entity: AnyEntity, day: date, warehouse: Warehouse, resume: bool
    ) -> MergeReport | None:
        source = warehouse.table(f"{STAGING}.{entity.name}")
        target = warehouse.table(f"{PROD}.{entity.name}")
        origin = source.state()
        if resume and target.came_from(origin):
            return None
        report = merge_run_date(
            day, source.read_run(day), target, entity.key, self.strict, origin
        )
        log.info("%s", report)
        return report

    def _catch_up(
        self,
        entity: AnyEntity,
        days: Sequence[date],
        landing: Landing,
        warehouse: Warehouse,
    ) -> None:
        exports = self._exports_of(entity)
        staged_df = union_all(
            entity.stage_day(
                day,
                {
                    name: read_export(landing, day, export)
                    for name, export in exports.items()
                },
            )
            for day in days
        )
        target = warehouse.table(f"{PROD}.{entity.name}")
        with create_work_folder(warehouse.spark) as folder:
            log.info(
                "%s",
                merge_run_dates(
                    days, materialize(staged_df, folder), target, entity.key
                ),
            )
