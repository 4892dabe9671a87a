"""Shared test inputs and pure-Python reference implementations. All text is synthetic."""

import random
import re
from itertools import combinations
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb

from logweir.llm.plans import equivalent_sql

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PYTHON_OPERATORS = re.compile("EvalPython|InPandas|InArrow|ExistingRDD")
CROSS_JOINS = re.compile("CartesianProduct|NestedLoopJoin")

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_words(seed, count, alphabet=ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(seed, count):
    """Generate ``count`` random words, grouped into ten-word sentences."""
    words = generate_words(seed, count)
    sentences = (" ".join(words[start : start + 10]) for start in range(0, count, 10))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result_df, plan_name, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = (
            connection.sql(equivalent_sql(plan_name)).to_arrow_table().to_pylist()
        )
    assert expected and sorted(result_df.toArrow().to_pylist(), key=str) == sorted(
        expected, key=str
    )


def shingle_set(text, shingle_size):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def brute_force_components(texts, shingle_size, threshold_percent):
    """Map each ID in ``{id: text}`` to its connected component's minimum ID, by all-pairs Jaccard."""
    shingles = {
        doc_id: set(map(" ".join, shingle_set(text, shingle_size)))
        for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for (id_a, set_a), (id_b, set_b) in combinations(shingles.items(), 2):
        overlap = 0 if components[id_a] is components[id_b] else len(set_a & set_b)
        if overlap and 100 * overlap >= threshold_percent * (
            len(set_a) + len(set_b) - overlap
        ):
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}
