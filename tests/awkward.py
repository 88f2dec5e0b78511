"""Generate small synthetic input tables that are far dirtier than real data.

Many people share a small pool of names, numbers and states to force collisions on every key. Any
cell may be null, blank, padded, misspelled or full of delimiters.
"""

import random
import unicodedata
from datetime import datetime, timedelta

from ballotlink.layouts import PERSON_ID, PROFILE_COLUMNS

WORDS = "ANNA ANA LUÍS LUIZ MELLO MELO VEL LUN STRAßE ÆRØ D'ULM ЙОЛА TRẦN 𠮷田 A.* SZ O".split()
NUMBERS = ["10", "010", "11", "222", "3333"]
STATES = {
    "fd": "Federal District",
    "sb": "São Brendal",
    "vx": "Vale do Xurém",
    "tv": "Tam-Velim",
}
OFFICES = {
    "DEPUTADO ESTADUAL": "Deputado do estado",
    "DEPUTADO FEDERAL": "Deputado",
    "SENADOR": "Senador",
    "GOVERNADOR": "Governador do estado",
    "PRESIDENTE": "PRESIDENTE",
    "1º SUPLENTE": "1º Suplente",
    "VICE-GOVERNADOR": "Vice-Governador",
}
PARTIES = {"PA": "PARTIDO A", "PB": "PARTIDO BÊ", "PC": "PARTIDO C"}
SNAPSHOTS = ["0309", "1009", "1209", "1309"]
EDGE_CASE_VALUES = [
    None,
    None,
    None,
    "",
    " ",
    "\xa0",
    "NA",
    'a "b", c; \\',
    "x\ny",
    "x\r\ny\n",
    "a_b",
]
EDGE_CASE_URLS = [
    None,
    "ne",
    "ne",
    "ne",
    "NE",
    "ne ",
    "?",
    "sem página",
    "host/a.b",
    "a.example/",
]
URL_TEMPLATES = [
    "https://www.rede.example/{}",
    "https://www.rede.example/{}",
    "HTTP://M.REDE.EXAMPLE/{}//",
    " rede.example/{}?ref=x#top",
    "https://www.m.rede.example/{}",
    "https://rede.example/p?xid=0&id={}&id=9",
    "https://rede.example/p#a?id={}",
    "https://rede.example/a b/{}",
]
START_TIME = datetime(2026, 9, 1)


class _TestDataGenerator:
    def __init__(self, seed: int, n_people: int):
        self.random = random.Random(seed)
        self.people = []
        for index in range(n_people):
            self.people.append(self.person(index))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, values):
        return self.random.choice(list(values))

    def name(self) -> str:
        return " ".join(self.random.choices(WORDS, k=self.random.randint(1, 4)))

    def person(self, index: int) -> dict:
        person = {
            "number": self.pick(NUMBERS),
            "name": self.name(),
            "ballot": self.pick(WORDS),
            "state": self.pick(STATES),
            "office": self.random.choices(list(OFFICES), [6, 3, 3, 1, 1, 1, 1])[0],
            "party": self.pick(PARTIES),
        }
        if self.chance(0.5):
            person["number"] = str(40000 + index)
        if self.people and self.chance(0.15):
            person = self.pick(self.people) | {"ballot": person["ballot"]}
        return person | {
            "id": "0" * 11 if self.chance(0.08) else f"{index * 7919:011d}"
        }

    def dirty(self, value: str | None, noise_rate: float) -> str | None:
        if value is None or not self.chance(noise_rate):
            return value
        position = self.random.randint(0, len(value))
        variants = [
            value.lower(),
            value.upper(),
            unicodedata.normalize("NFD", value),
            f"\t{value}\xa0",
            value.replace(" ", "\u2003 "),
            value.replace("S", "Z").replace("LL", "L"),
            value[:position] + value[position + 1 :],
            value[:position]
            + self.pick("AXÇ😀")
            + value[position + self.random.randint(0, 1) :],
            value.lstrip("0"),
        ]
        return self.pick(EDGE_CASE_VALUES if self.chance(0.35) else variants)

    def soiled(self, row: dict, noise_rate: float) -> dict:
        return {column: self.dirty(value, noise_rate) for column, value in row.items()}

    def time(self) -> datetime | None:
        offset = timedelta(
            days=self.pick([0, 1, 14, 15]), microseconds=self.pick([0, 0, 1, -1])
        )
        return None if self.chance(0.1) else START_TIME + offset

    def registry_row(self, person: dict, snapshot_label: str) -> dict:
        state = STATES[person["state"]].replace("Federal District", "Distrito Federal")
        row = {
            PERSON_ID: person["id"],
            "nr_candidato": person["number"],
            "nm_candidato": person["name"],
            "nm_urna_candidato": person["ballot"],
            "nm_ue": "BRASIL" if person["office"] == "PRESIDENTE" else state.upper(),
            "ds_cargo": person["office"],
            "nm_partido": PARTIES[person["party"]],
            "ds_situacao_candidatura": self.pick(
                ["APTO"] * 5 + ["INAPTO", "CADASTRADO"]
            ),
        }
        return self.soiled(row, 0.04) | {"snapshot_label": snapshot_label}

    def profile(self, noise_rate: float = 0.08) -> dict:
        person = self.pick(self.people)
        page_id = self.pick(
            [person["id"]] * 6 + [self.pick(self.people)["id"], person["party"]]
        )
        state = (
            "BRASIL" if person["office"] == "PRESIDENTE" else STATES[person["state"]]
        )
        if self.chance(0.3):
            state = state.replace("Federal District", "Distrito  Federal")
        ocd_id = f"country:xz/fed:{person['state']}"
        row = {
            "district_id": state,
            "ocd_id": self.pick([ocd_id] * 5 + ["country:xz", "ed:sb"]),
            "district_type": "ASSEMBLY",
            "office_title": OFFICES[person["office"]],
            "figure_name": self.dirty(person["name"], noise_rate * 2),
            "nome_urna": person["ballot"],
            "figure_id": person["number"],
            "party_id": person["party"],
            "url": (
                self.pick(EDGE_CASE_URLS)
                if self.chance(0.3)
                else self.pick(URL_TEMPLATES).format(page_id)
            ),
            "district_name": state,
            "party": PARTIES[person["party"]],
            PERSON_ID: person["id"],
        }
        return dict.fromkeys(row) if self.chance(0.01) else self.soiled(row, noise_rate)

    def cell(self, value: str | None) -> str:
        if value is None:
            return self.pick(["", "NA", '""', '"NA"'])
        return '"' + value.replace('"', '""') + '"' if self.chance(0.6) else value

    def file(self, index: int) -> dict:
        delimiter = self.pick(",;")
        line_ending = self.pick(["\n", "\r\n"])
        header = self.random.sample(
            [*PROFILE_COLUMNS, PERSON_ID], self.pick([12, 12, 12, 11, 10])
        )
        header += self.pick([[]] * 8 + [["url"], ['bro"ken']])
        lines = [delimiter.join(map(self.cell, header))]
        for _ in range(self.random.randint(0, 7)):
            row = self.profile(0.1)
            line = delimiter.join(self.cell(row.get(column)) for column in header)
            malformed_lines = ["", " ", line[:-9], line + delimiter, f'"a"b{line}']
            lines.append(self.pick([line] * 9 + malformed_lines))
        text = self.pick(["", "", "\ufeff", "\ufeff\n"]) + line_ending.join(lines)
        text = self.pick([text + line_ending] * 6 + [text] * 3 + ["", "\ufeff\r\n\n"])
        name_template = self.pick(
            ["a_{}.csv"] * 6 + ["é b%20{}.csv.bak", "ZZ{}.csv", "zz{}.csv", "{}.CSV"]
        )
        age = timedelta(days=self.random.randint(0, 60))
        return {
            "file_name": name_template.format(index),
            "modified_at": START_TIME - age,
            "file_text": text,
        }

    def numbered(self, rows: list[dict], id_column: str = "row_id") -> list[dict]:
        """Duplicate some rows, then assign unique, non-contiguous IDs in random order."""
        rows = rows + [row for row in rows if self.chance(0.05)]
        row_ids = self.random.sample(range(-1000, 400_000), len(rows))
        return [row | {id_column: row_id} for row, row_id in zip(rows, row_ids)]


def _copy_fields(row: dict, **field_mapping: str) -> dict:
    return row | {target: row[source] for target, source in field_mapping.items()}


def generate_edge_case_tables(
    seed: int = 1, n_people: int = 160
) -> dict[str, list[dict]]:
    """Generate the rows of every input table, in the format ``write_tables`` expects."""
    gen = _TestDataGenerator(seed, n_people)

    def generate_profiles(rows_per_person: float) -> list[dict]:
        return [gen.profile() for _ in range(int(n_people * rows_per_person))]

    registry = gen.numbered(
        [
            gen.registry_row(person, snapshot_label)
            for snapshot_label in SNAPSHOTS
            for person in gen.people
            for _ in range(gen.pick([1] * 10 + [0, 2]))
        ]
    )
    profiles = gen.numbered(
        [row | {"collected_at": gen.time()} for row in generate_profiles(2.5)]
    )
    legacy_profiles = [
        _copy_fields(
            row,
            state="district_id",
            title="office_title",
            nome_completo="figure_name",
            numero="figure_id",
            sigla_partido="party_id",
            nome_partido="party",
        )
        for row in generate_profiles(0.8)
    ]
    late_profiles = [
        _copy_fields(
            row | {"ano_eleicao": gen.pick(["2026", "2026", "", None])},
            nome_ue="district_id",
            ds_cargo="office_title",
            nm_candidato="figure_name",
            nm_urna_candidato="nome_urna",
            nr_candidato="figure_id",
            sg_partido="party_id",
            nm_partido="party",
            url1="url",
        )
        for row in generate_profiles(0.4)
    ]
    files = [gen.file(index) for index in range(n_people // 5)]
    files += [file | {"file_name": "again_" + file["file_name"]} for file in files[::3]]
    reviews = [
        row
        | {
            "sheet": gen.pick(["1209", "1209", "1309", "1309", "0101"]),
            "dup": gen.pick(
                [1.0] * 8 + [2.0, None, 1.5, -0.0, 1e20, float("nan"), float("inf")]
            ),
            "reviewed_at": gen.time(),
        }
        for row in gen.random.sample(profiles, n_people) + generate_profiles(0.3)
    ]
    labels = [
        {
            "profile_row_id": -5000,
            "registry_row_id": registry[0]["row_id"],
            "is_match": True,
        }
    ]
    for row in profiles:
        matching_entries = [
            entry for entry in registry if entry[PERSON_ID] == row[PERSON_ID]
        ]
        entry = gen.pick(
            matching_entries if matching_entries and gen.chance(0.7) else registry
        )
        for _ in range(gen.pick([1, 1, 1, 2])):
            is_match = gen.pick(
                [entry in matching_entries] * 10 + [None, entry not in matching_entries]
            )
            pair = {"profile_row_id": row["row_id"], "registry_row_id": entry["row_id"]}
            labels.append(pair | {"is_match": is_match})
    districts = [
        {
            "state": name,
            "ocd_id": f"country:xz/fed:{code}",
            "district_type": district_type,
            "title": title,
        }
        for code, state in STATES.items()
        for name, district_type in ((state, "ASSEMBLY"), (state.upper(), "A"))
        for title in ("Deputado do estado", "Senador")
    ]
    delivered = generate_profiles(0.45)
    for row in delivered[::4]:
        row[PERSON_ID] = gen.pick(
            [str(row[PERSON_ID]).lstrip("0"), gen.pick(gen.people)["id"]]
        )
    corrections = [row | {"corrected_at": gen.time()} for row in generate_profiles(0.3)]
    states = [*STATES.items(), ("SB", "Outro Brendal")]
    parties = [
        ("PA", "PARTIDO A"),
        ("PA", "NOVO A"),
        ("PA", None),
        ("PB", None),
        (None, "SEM"),
    ]
    return {
        "registry": registry,
        "profiles": profiles,
        "legacy_profiles": gen.numbered(legacy_profiles),
        "late_profiles": gen.numbered(late_profiles),
        "batch_files": files,
        "delivered": gen.numbered(delivered),
        "corrections": gen.numbered(corrections),
        "reviews": gen.numbered(reviews),
        "match_labels": labels,
        "districts": districts,
        "states": [{"sigla": code, "uf": name} for code, name in states],
        "parties": [{"party_id": code, "party": name} for code, name in parties],
    }
