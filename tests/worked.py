"""Row builders for tests with hand-computed expected results."""

from ballotlink.layouts import PERSON_ID

WITHHELD_ID = "00000000000"


def listed(
    person_id, name, number="10", state="ARUVÃ", status="APTO", day="1309", **more
):
    """Build a registry row."""
    return {
        "snapshot_label": day,
        PERSON_ID: person_id,
        "nr_candidato": number,
        "nm_candidato": name,
        "nm_ue": state,
        "ds_cargo": "SENADOR",
        "nm_partido": "PARTIDO A",
        "ds_situacao_candidatura": status,
    } | more


def row(name, number="10", state="Aruva", url="u", person_id=None, **more):
    """Build a row for the profiles, delivered, corrections or reviews table."""
    ballot_key = {"figure_id": number, "district_id": state, "office_title": "Senador"}
    return ballot_key | {"figure_name": name, "url": url, PERSON_ID: person_id} | more
