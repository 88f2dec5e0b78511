"""Release versioning: each edition's input lineage and the row changes (errata) between editions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from ballotlink.errors import MissingInputError
from ballotlink.layouts import PERSON_ID, PROFILE_COLUMNS, build_schema
from ballotlink.operators.changes import join_before_after, classify_change
from ballotlink.plans.publishing import load_release, publish_csv
from ballotlink.sources.store import Store

EDITION_TABLE = "editions"
ERRATA_TABLE = "errata"
ERRATA_EXPORT = "exports/errata"
ERRATA_SCHEMA = build_schema("release_label", PERSON_ID, "change", *PROFILE_COLUMNS)


class Edition(NamedTuple):
    """An edition's number, starting at 1, and the version of each of its inputs."""

    number: int
    inputs: Mapping[str, str]


def get_current_edition(store: Store, label: str) -> Edition | None:
    """Return the current edition of a release, or None if it has not been published."""
    is_published = store.has(EDITION_TABLE, label)
    return Edition(**store.load_json(EDITION_TABLE, label)) if is_published else None


def get_store_at_edition(store: Store, label: str, edition_number: int) -> Store:
    """Return the store as of an edition's publication, with its release, exports and errata."""
    for historical_store in store.history(EDITION_TABLE, label):
        if get_current_edition(historical_store, label).number == edition_number:
            return historical_store
    raise MissingInputError(
        f"release {label} has no edition {edition_number} in {store.root.path}"
    )


def compute_errata(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two editions by person ID, returning each changed row and its ``change`` type.

    Inserts and updates carry the new values; deletes carry the old ones.
    """
    change_type = classify_change("insert", "delete", "update").alias("change")
    return (
        join_before_after(old_df, new_df, PERSON_ID, PROFILE_COLUMNS)
        .filter("NOT before <=> after")
        .select(PERSON_ID, change_type, coalesce("after", "before").alias("row"))
        .select(PERSON_ID, "change", "row.*")
    )


@contextmanager
def publish_edition(
    store: Store, label: str, inputs: Mapping[str, str]
) -> Iterator[None]:
    """Record the release saved inside the ``with`` block as the next edition.

    If a previous edition exists, also publish the errata against it.
    """
    previous_edition = get_current_edition(store, label)
    previous_release = previous_edition and load_release(store, label)
    yield
    if previous_edition:
        errata = compute_errata(previous_release, load_release(store, label))
        errata = errata.select(lit(label).alias("release_label"), "*")
        publish_csv(
            store, store.save(errata, ERRATA_TABLE, label), ",", label, ERRATA_EXPORT
        )
    edition = Edition(previous_edition.number + 1 if previous_edition else 1, inputs)
    store.save_json(edition._asdict(), EDITION_TABLE, label)
