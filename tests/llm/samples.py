"""Small test corpora. All texts are synthetic."""

from functools import cache
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ballotlink.llm.vocabulary import resolve_tokenizer_path
from tests.support import STATEMENTS, make_df

SYLLABLES = "ka lo mi ne su ta ri vo pe da gu bé ño".split()
# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "fingerprint group row copy document ids length piece offset sequence_id start score "
    "predicted kept label term content original payload host logit report _salt "
    "phrase a l r n rank node digest bucket buckets cluster component_id weight"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "It's 3.14, isn't it?!  They'LL   say\n\n  so.\r\n",
    "ÉTÉ e\u0301te\u0301 İstanbul ΟΔΟΣ ß×÷. é, ×, a\u00a0 b\u2028 c\u3000 d\x85 e\x1f f",
    "a  <|endoftext|> b<|endoftext|>. <|ENDOFTEXT|> <|startoftext|>",
    "日本語のテキスト 🙂👩\u200d👩\u200d👧 \x00 nul\x00\x00",
    "a" * 5000 + " " + "1234567890" * 300,
]
EDGE_CASE_CHARACTERS = " \t\n\r\x0b\x1c\x85\xa0 　'sSdtaéÉ×÷.,!/0≠́꟎の🙂\x00"
EDGE_CASE_FRAGMENTS = [*EDGE_CASE_CHARACTERS, "ll", "the", "<|endoftext|>"]
edge_case_text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30
).map("".join)


def prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng, sentences = Random(seed), []
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(4, 14))
        words = [
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
            for _ in range(sentence_length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= sentence_length
    return "".join(sentences).strip()


def rude(seed: int, n_words: int = 80) -> str:
    """Generate toxic text by inserting one to three insults into synthetic prose."""
    words = prose(seed, n_words).split(" ")
    rng = Random(seed)
    for _ in range(1 + seed % 3):
        words.insert(
            rng.randrange(len(words)), rng.choice(["dimwit", "Nitwit,", "oafish"])
        )
    return " ".join(words)


def junk(seed: int) -> str:
    """Generate low-quality text: a navigation menu, symbol-heavy text or all-caps text."""
    words = prose(seed).split(" ")
    return [" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper()][seed % 3]


def make_edge_case_rows() -> list[tuple]:
    """Return rows with the edge-case texts, a very long text, a duplicate, and null and negative IDs."""
    extra_rows = [
        (50, prose(1, 30_000)),
        (51, prose(2)),
        (51, prose(2)),
        (None, prose(3)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows, (-7, prose(4))]


def add_conflicting_columns(df):
    """Add all ``CONFLICTING_COLUMNS`` to a DataFrame."""
    return df.selectExpr("*", *[f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS])


def make_documents_df(spark, rows):
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns to test for name collisions."""
    return add_conflicting_columns(
        make_df(spark, "doc_id long, text string", *rows).coalesce(3)
    )


def write_corpus(folder, docs=(), labels=(), pages=(), benchmark=()) -> str:
    """Write a data folder from ``(id, text)``, ``(id, quality, toxic)`` and ``(id, url, html)`` tuples."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            [(*doc, None, f"site{len(doc[1] or '') % 3}") for doc in docs],
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
            },
        ),
        "labels": (
            labels,
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "pages": (
            pages,
            {"page_id": long_type, "url": string_type, "html": string_type},
        ),
        "benchmark": (benchmark, {"item_id": long_type, "text": string_type}),
    }
    for name, (rows, columns) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_reference_sql(name: str, data_dir: str) -> list[tuple]:
    """Run one of the package's SQL statements in DuckDB and return its rows."""
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.execute(STATEMENTS.render(name)).fetchall()


@cache
def library_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def encode_with_library(name: str, text: str | None) -> list[int]:
    """Encode the full text with the ``tokenizers`` library and return its token IDs."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
