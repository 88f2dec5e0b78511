"""Orchestrate all deliveries from one entry point, passing data between stages through the store.

A stage publishes its release, exports, audit and errata in one atomic commit, as an *edition*. An
interrupted run therefore leaves every release consistent, at either its old or its new edition. An
edition records the version of each of its inputs. It is stale if any of those has changed, or if an
upstream release is stale.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from ballotlink.election import (
    CONTEST_EXCEPTION,
    FIRST_RELEASE,
    FIRST_SNAPSHOT,
    LATEST_SNAPSHOT,
    SECOND_SNAPSHOT,
)
from ballotlink.errors import JobError, MissingInputError
from ballotlink.layouts import SOURCE_COLUMNS, STACKED_PROFILES_SCHEMA, build_schema
from ballotlink.operators.columns import create_literal_df, union_by_name
from ballotlink.plans.backlog import (
    UNMATCHED_TABLE,
    BacklogInputs,
    distinct_unmatched,
    export_review_cases,
    prepare_backlog,
)
from ballotlink.plans.editions import (
    ERRATA_SCHEMA,
    ERRATA_TABLE,
    get_current_edition,
    publish_edition,
)
from ballotlink.plans.incremental import (
    build_worklist,
    release_incremental,
    save_worklist,
    with_identity,
)
from ballotlink.plans.initial import (
    NAME_RULES_SCHEMA,
    SlotConflictRules,
    release_initial,
)
from ballotlink.plans.intake import STACKED_TABLE, Batches
from ballotlink.plans.publishing import RELEASE_TABLE, load_release
from ballotlink.plans.recovery import (
    REMAINING_TABLE,
    release_recovery,
    find_uncovered_persons,
)
from ballotlink.plans.registry import (
    PERSONS_TABLE,
    extract_of,
    prepare_persons,
    require_snapshot,
)
from ballotlink.plans.reviews import sheet_of
from ballotlink.session import run_concurrently
from ballotlink.sources.lineage import changed_inputs, compute_content_hashes
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_table

log = logging.getLogger(__name__)

SNAPSHOTS = (FIRST_SNAPSHOT, SECOND_SNAPSHOT, LATEST_SNAPSHOT)
SETTINGS_TABLE = "cycle_settings"
STATE_TABLE = "stage_state"
AUDIT_TABLE = "stage_audit"
AUDIT_SCHEMA = build_schema("stage", "release_label", "item", ("n_rows", LongType()))
STATUS_SCHEMA = build_schema(
    "release_label",
    "stage",
    ("edition", IntegerType()),
    "status",
    ("changed_inputs", ArrayType(StringType())),
)


class CycleSettings(NamedTuple):
    """Options for a delivery cycle; see :func:`initial_delivery` and :func:`recovery_delivery`."""

    snapshots: Sequence[str] = SNAPSHOTS
    first_release: str = FIRST_RELEASE
    exception: str | None = CONTEST_EXCEPTION
    name_rules: str | None = None
    id_overrides: Mapping[str, str] | None = None
    strict_deny_list: bool = False


class Stage(NamedTuple):
    """A release, its dependencies, and the function that saves it and returns its row counts.

    Each entry in ``tables`` is a whole input table, or a single review sheet as ``reviews/<label>``.
    """

    label: str
    snapshot: str
    tables: Sequence[str]
    releases: Sequence[str]
    options: Sequence[str]
    run: Callable[[Store, DataFrame], dict[str, int]]

    @property
    def sources(self) -> list[str]:
        """The names of the stage's input tables and its registry extract."""
        return [*self.tables, f"registry/{self.snapshot}"]


@dataclass(frozen=True)
class Cycle:
    """A delivery pipeline with one stage per registry snapshot.

    The first snapshot runs the initial delivery, the second the incremental delivery, and each
    later one a recovery of the backlog at that point. Inputs come from ``tables`` or are read once
    from the data directory, so the recorded version matches the rows that were actually used.
    """

    store: Store
    data_dir: str
    settings: CycleSettings = CycleSettings()
    tables: dict[str, DataFrame] = field(default_factory=dict)
    _versions: dict[str, str] = field(default_factory=dict, init=False)

    def stages(self) -> dict[str, Stage]:
        """Return the stages: ``initial``, ``incremental``, ``recovery``, ``recovery_<label>``."""
        first_label, (snapshot, *later_labels) = (
            self.settings.first_release,
            self.settings.snapshots,
        )
        initial_tables = [
            *Batches._fields,
            *["name_rules"] * bool(self.settings.name_rules),
        ]
        conflict_options = ["exception", "id_overrides"]
        stages = {
            "initial": Stage(
                first_label,
                snapshot,
                initial_tables,
                [],
                conflict_options,
                self._initial,
            )
        }
        for previous_label, label in pairwise([first_label, *later_labels]):
            if previous_label == first_label:
                tables = ["corrections", f"reviews/{label}"]
                run = partial(self._incremental, label)
                stages["incremental"] = Stage(
                    label, label, tables, [first_label], [], run
                )
            else:
                name = f"recovery_{label}" if "recovery" in stages else "recovery"
                tables = ["parties", f"reviews/{previous_label}", f"reviews/{label}"]
                run = partial(self._recovery, previous_label, label)
                options = ["strict_deny_list"]
                stages[name] = Stage(
                    label, label, tables, [first_label, previous_label], options, run
                )
        return stages

    def finished(self) -> list[str]:
        """Return the labels of the releases whose most recent stage run completed."""
        labels = self.store.labels(STATE_TABLE)
        return [
            label
            for label in labels
            if self.store.load_json(STATE_TABLE, label)["finished"]
        ]

    def stale(self) -> dict[str, list[str]]:
        """Map each stale release, in stage order, to its changed or stale inputs."""
        stages = self.stages().values()
        published = [
            stage for stage in stages if get_current_edition(self.store, stage.label)
        ]
        self._measure([source for stage in published for source in stage.sources])
        stale = {}
        for stage in published:
            recorded_versions = get_current_edition(self.store, stage.label).inputs
            changed = changed_inputs(recorded_versions, self._inputs(self.store, stage))
            stale_upstream = [
                f"{RELEASE_TABLE}/{label}" for label in stage.releases if label in stale
            ]
            if changed or stale_upstream:
                stale[stage.label] = sorted({*changed, *stale_upstream})
        return stale

    def run(self, name: str) -> None:
        """Run one stage, even if it has run before. It is marked unfinished until it completes."""
        stages = self.stages()
        if name not in stages:
            raise JobError(
                f"unknown stage {name!r}; the stages are {', '.join(stages)}"
            )
        self._prepare([stages[name]])
        self.store.save_json({"finished": False}, STATE_TABLE, stages[name].label)
        self.store.transact(partial(self._publish, name))

    def resume(self) -> None:
        """Run the unfinished stages in order."""
        self._rebuild(
            {stage.label for stage in self.stages().values()} - set(self.finished())
        )

    def restate(self) -> None:
        """Rerun only the stages whose release is stale, in order."""
        stale = self.stale()
        self.store.report("stale_releases", stale)
        self._rebuild(set(stale))

    def _rebuild(self, labels: set[str]) -> None:
        stages_to_run = {
            name: stage
            for name, stage in self.stages().items()
            if stage.label in labels
        }
        if stages_to_run:
            self._prepare(list(stages_to_run.values()))
        for name in stages_to_run:
            self.store.transact(partial(self._publish, name))

    def _prepare(self, stages: Sequence[Stage]) -> None:
        self._measure([source for stage in stages for source in stage.sources])
        registry = self._table("registry")
        for stage in stages:
            require_snapshot(registry, stage.snapshot)
        prepare_persons(self.store, registry, [stage.snapshot for stage in stages])

    def _publish(self, name: str, store: Store) -> None:
        stage = self.stages()[name]
        if unfinished := set(stage.releases) - set(self.finished()):
            raise MissingInputError(
                f"release {max(unfinished)} is not finished in {store.root.path}"
            )
        log.info("running stage %s for release %s", name, stage.label)
        with publish_edition(store, stage.label, self._inputs(store, stage)):
            counts = stage.run(store, store.load(PERSONS_TABLE, stage.snapshot))
        audit_rows = [
            (name, stage.label, item, n_rows) for item, n_rows in counts.items()
        ]
        store.save(
            create_literal_df(store.spark, audit_rows, AUDIT_SCHEMA).coalesce(1),
            AUDIT_TABLE,
            stage.label,
        )
        store.save_json({"finished": True}, STATE_TABLE, stage.label)
        store.save_json(self.settings._asdict(), SETTINGS_TABLE)

    def _table(self, name: str) -> DataFrame:
        if name not in self.tables:
            read_args = (
                (self.settings.name_rules, NAME_RULES_SCHEMA)
                if name == "name_rules"
                else (name,)
            )
            self.tables[name] = read_table(self.store.spark, self.data_dir, *read_args)
        return self.tables[name]

    def _source(self, name: str) -> DataFrame:
        table, separator, label = name.partition("/")
        if not separator:
            return self._table(table)
        return {"registry": extract_of, "reviews": sheet_of}[table](
            self._table(table), label
        )

    def _measure(self, sources: Sequence[str]) -> None:
        unhashed_sources = {
            name: self._source(name) for name in sources if name not in self._versions
        }
        self._versions.update(compute_content_hashes(unhashed_sources))

    def _inputs(self, store: Store, stage: Stage) -> dict[str, str]:
        """Return the current version of each source, upstream release and option of a stage."""
        self._measure(stage.sources)
        return (
            {name: self._versions[name] for name in stage.sources}
            | {
                f"{RELEASE_TABLE}/{label}": store.version(RELEASE_TABLE, label)
                for label in stage.releases
            }
            | {
                f"option/{name}": json.dumps(getattr(self.settings, name))
                for name in stage.options
            }
        )

    def _stacked(self, store: Store) -> DataFrame:
        return store.load(
            STACKED_TABLE, self.settings.first_release, STACKED_PROFILES_SCHEMA
        )

    def _initial(self, store: Store, persons: DataFrame) -> dict[str, int]:
        settings = self.settings
        batches = Batches(*map(self._table, Batches._fields))
        name_rules = self._table("name_rules") if settings.name_rules else None
        conflict_rules = SlotConflictRules(
            settings.exception, settings.id_overrides, name_rules
        )
        release = release_initial(
            store, batches, lambda: persons, settings.first_release, conflict_rules
        )
        return release.counts

    def _incremental(
        self, label: str, store: Store, persons: DataFrame
    ) -> dict[str, int]:
        delivered = load_release(store, self.settings.first_release)
        corrections = self._table("corrections")
        reviews = self._table("reviews")
        profiles = with_identity(self._stacked(store))
        unsaved_worklist = build_worklist(
            profiles, delivered, corrections, persons, SOURCE_COLUMNS
        )
        worklist, counts = save_worklist(store, unsaved_worklist, label)
        release = release_incremental(
            store, worklist, delivered, corrections, reviews, persons, label
        )
        return counts | release.counts

    def _recovery(
        self, previous_label: str, label: str, store: Store, persons: DataFrame
    ) -> dict[str, int]:
        delivered = load_release(store, previous_label)
        reviews, parties, registry = map(
            self._table, ("reviews", "parties", "registry")
        )
        inputs = BacklogInputs(self._stacked(store), delivered, reviews, registry)
        strict = self.settings.strict_deny_list
        (links, counts), _ = prepare_backlog(
            store, inputs, previous_label, label, strict, persons
        )
        release, *_ = run_concurrently(
            store.spark,
            lambda: release_recovery(
                store, links, delivered, reviews, persons, parties, label
            ),
            lambda: store.save(distinct_unmatched(links), UNMATCHED_TABLE, label),
            lambda: export_review_cases(store, links, delivered, label),
        )
        store.save(
            find_uncovered_persons(persons, release.rows), REMAINING_TABLE, label
        )
        return counts | release.counts


def _load_published_cycle(spark: SparkSession, data_dir: str, out_dir: str) -> Cycle:
    """Load the cycle in an output directory, using the settings from its last run."""
    store = Store(spark, out_dir)
    if not store.has(SETTINGS_TABLE):
        raise MissingInputError(
            f"delivery_cycle has published no release in {store.root.path}"
        )
    return Cycle(store, data_dir, CycleSettings(**store.load_json(SETTINGS_TABLE)))


def delivery_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stage: str | None = None,
    snapshots: Sequence[str] = SNAPSHOTS,
    first_release: str = FIRST_RELEASE,
    exception: str | None = CONTEST_EXCEPTION,
    name_rules: str | None = None,
    id_overrides: Mapping[str, str] | None = None,
    strict_deny_list: bool = False,
) -> DataFrame:
    """Run the unfinished deliveries in order, or one named stage, and return all releases."""
    options = (
        snapshots,
        first_release,
        exception,
        name_rules,
        id_overrides,
        strict_deny_list,
    )
    cycle = Cycle(Store(spark, out_dir), data_dir, CycleSettings(*options))
    if stage:
        cycle.run(stage)
    else:
        cycle.resume()
    releases = [
        load_release(cycle.store, label).select(lit(label).alias("release_label"), "*")
        for label in cycle.finished()
    ]
    return union_by_name(*releases)


def release_status(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Report each release's status and any inputs that made it stale, without changing anything."""
    cycle = _load_published_cycle(spark, data_dir, out_dir)
    status_rows = []
    stale = cycle.stale()
    for name, (label, *_) in cycle.stages().items():
        edition = get_current_edition(cycle.store, label)
        status = "stale" if label in stale else "current" if edition else "unpublished"
        status_rows.append(
            (label, name, edition and edition.number, status, stale.get(label, []))
        )
    return create_literal_df(spark, status_rows, STATUS_SCHEMA)


def restate_releases(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Rebuild only the stale releases, and return the errata of each release's latest edition."""
    cycle = _load_published_cycle(spark, data_dir, out_dir)
    cycle.restate()
    return cycle.store.load_many(
        ERRATA_TABLE, cycle.store.labels(ERRATA_TABLE), ERRATA_SCHEMA
    )
