"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
import re

import pyarrow.parquet as pq

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two joined WORDS ",
    "it's we'll THEY'RE 12345 !!!\n\n\n  x \x1c\x85 y\x00",
    "ÉCOLE école İstanbul ß 漢字かな交じり文 🙂🙂 á",
    "before<|endoftext|> after <|endoftext|><|endoftext|>",
    "a" * 3_001,
]

# Output and temporary column names that could collide with input columns.
CONFLICTING_COLUMNS = (
    "fingerprint component_id record row first key size bucket shard slot draw writer place epoch"
    " origin weight score guess lang_pred language token_ids decoded n_tokens learned block count"
    " _words _shingle _hash _salt runs collapsed secrets terms query_id rank word id meta.url"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(n_words, seed, n_kinds=500):
    """Generate text with Zipf-distributed words from a vocabulary of size ``n_kinds``."""
    weights = [1 / rank for rank in range(1, n_kinds + 1)]
    word_ids = random.Random(seed).choices(range(n_kinds), weights, k=n_words)
    return " ".join(f"w{n}" for n in word_ids)


def make_document_rows(texts, first_id=0, lang="en", source="web"):
    return [
        (n, text, lang, source, len(text or ""))
        for n, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows():
    """Build rows with nulls in each column, a very long text, and duplicate texts and rows."""
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, generate_text(30_000, 1), *[generate_text(40, 2)] * 3]
    )
    null_rows = [
        (None, generate_text(30, 3), "en", "web", 1),
        (-7, generate_text(20, 4), None, None, None),
    ]
    return [*rows, rows[-1], *null_rows]


def documents(spark, rows, clashing=False):
    if clashing:
        schema = ", ".join(
            [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
        )
        return make_dataframe(
            spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
        ).coalesce(2)
    return make_dataframe(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)


def read_parquet_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect rows as tuples in a deterministic order."""
    quoted = [
        f"`{name}`" if str(name) in CONFLICTING_COLUMNS else name for name in columns
    ]
    return sort_rows(map(tuple, df.select(*quoted or "*").collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def uses_python_udf(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return bool(re.search("Python|Arrow|Pandas", plan))
