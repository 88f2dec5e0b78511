"""Dates, labels and other constants for the default election."""

ELECTION_YEAR = "2026"

# Labels (DDMM) of the registry snapshots used for the three releases.
FIRST_SNAPSHOT = "0309"
SECOND_SNAPSHOT = "1209"
LATEST_SNAPSHOT = "1309"
# The first release has its own label; later releases reuse their snapshot label.
FIRST_RELEASE = "0905"

# Length of a person ID, including leading zeros.
PERSON_ID_DIGITS = 11
# The electoral court's placeholder for unpublished IDs. Many different people share it.
REDACTED_PERSON_ID = "0" * PERSON_ID_DIGITS

# Registry values that exclude a candidacy from deliveries.
INELIGIBLE_STATUS = "INAPTO"
SUBSTITUTE_OFFICE_WORD = "SUPLENTE"
EXCLUDED_OFFICE = "VICE-GOVERNADOR"

# Offices that the first release reads from the ongoing collection; the rest come from batches.
COLLECTED_OFFICES = ("Senador", "PRESIDENTE", "Governador do estado")

# Rows whose ballot name contains this substring stay eligible when a ballot slot is contested.
CONTEST_EXCEPTION = "D'ULM"

# Placeholder that collectors enter instead of a URL when they find no page.
URL_PLACEHOLDER = "ne"

# Maps state names used by collectors to those used by the electoral court.
STATE_ALIASES = {"Federal District": "Distrito Federal"}

# Normalization rules for title-cased state labels, and the label used for national offices.
PLACE_NAME_REPLACEMENTS = (
    (" Do", " do"),
    (" De", " de"),
    ("Distrito Federal", "Federal District"),
)
COUNTRY = "Brasil"

# Maps title-cased office labels to the canonical form used in deliveries.
OFFICE_TITLE_MAPPING = {
    "Deputado": "Deputado",
    "Deputado Federal": "Deputado",
    "Deputado Estadual": "Deputado do estado",
    "Deputado Distrital": "Deputado do estado",
    "Deputado Do Estado": "Deputado do estado",
    "Governador": "Governador do estado",
    "Governador Do Estado": "Governador do estado",
    "Senador": "Senador",
    "Presidente": "Presidente",
    "Vice-Presidente": "Vice-Presidente",
}

# Flag values for whether the person in a delivered row is still in the registry.
REGISTERED = "sim"
NOT_REGISTERED = "não"

# File name patterns: include data files and exclude those the sender marked as discarded.
FILE_INCLUDE = "csv"
FILE_EXCLUDE = "ZZ"
