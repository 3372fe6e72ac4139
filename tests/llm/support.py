"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tickloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score kept text_key row rank node digest group length piece offset ids id key line lines "
    "batch count token host path own html wrapper a.b"
).split()


def tokenizer_path(byte_level):
    name = BYTE_TOKENIZER if byte_level else WORD_TOKENIZER
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_text(num_words, seed, alphabet="abcdefghijklmnop"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


LONG_TEXT = "\n".join(random_text(100, seed) for seed in range(400))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, random_text(80, "repeated")),
    (5, random_text(80, "repeated")),
    (6, random_text(70, "first of an id")),
    (6, random_text(90, "second of an id")),
    (None, random_text(60, "no id")),
    (None, None),
    (-(2**63), "ÀB İß  x y 日本語のテキスト 😀 <|endoftext|> nul\x00byte é"),
    (2**63 - 1, LONG_TEXT),
]


def documents(spark, rows, clashing=False):
    """Build a DataFrame from (doc_id, text) rows, optionally adding ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **dict.fromkeys(["lang", "source"], pa.nulls(len(rows), pa.string())),
        "n_chars": pa.nulls(len(rows), pa.int64()),
        **dict.fromkeys(
            CONFLICTING_COLUMNS * clashing, pa.array(["extra"] * len(rows), pa.string())
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def edge_case_documents(spark):
    return documents(spark, EDGE_CASE_ROWS, clashing=True)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_corpus_sql(sql, data_dir):
    """Run a DuckDB query against the ``documents`` table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda x: zlib.crc32(x.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "MapInArrow"))
