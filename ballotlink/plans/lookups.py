"""District, party and state lookup tables, deduplicated by key so that joins never fan out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, struct

from ballotlink.operators.columns import rename_columns
from ballotlink.plans.terms import PROFILE_SIDE


def build_district_lookup(districts: DataFrame) -> DataFrame:
    """Return the minimum ``district`` struct (OCD ID and type) per ``place`` and ``office``."""
    renamed = rename_columns(
        districts, {"state": PROFILE_SIDE.state, "title": PROFILE_SIDE.office_label}
    )
    key_columns = [PROFILE_SIDE.term(key).alias(key) for key in ("place", "office")]
    min_district = F.min(struct("ocd_id", "district_type"))
    return renamed.groupBy(*key_columns).agg(min_district.alias("district"))


def build_party_lookup(parties: DataFrame) -> DataFrame:
    """Return the lexicographically first name per ``party_id`` as ``listed_party``."""
    return parties.groupBy("party_id").agg(F.min("party").alias("listed_party"))


def build_state_lookup(states: DataFrame) -> DataFrame:
    """Return the lexicographically first name per lower-case ``state_code`` as ``uf``."""
    return states.groupBy(lower("sigla").alias("state_code")).agg(
        F.min("uf").alias("uf")
    )
