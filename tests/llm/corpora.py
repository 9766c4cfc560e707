"""Synthetic corpus generators and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_arrow_table, make_df

TEXTS_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Syllables for each synthetic language.
SYLLABLES = {
    "ka": "ka ki ko ta ti to na ni no ra ri mo".split(),
    "sh": "shu zhe brz wsk ych prz cze szy dz ow".split(),
    "el": "él èu oi ou eau lle que aux é ai".split(),
    "ru": "да не ко ли ст во ра по ни те".split(),
}


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng.randrange(10**9), 2).replace(" ", "")
    return " ".join(words)


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of texts, using each text's index as its ``doc_id``."""
    return make_df(spark, enumerate(texts), TEXTS_SCHEMA).repartition(3, "doc_id")


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_spans(texts: Sequence[str | None], window: int) -> list[str]:
    words_by_doc = [split_words(text) for text in texts]
    spans_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    span_counts = Counter(span for spans in spans_by_doc for span in spans)
    deduped_texts = []
    for words, spans in zip(words_by_doc, spans_by_doc):
        drop_indices = {
            i + offset
            for i, span in enumerate(spans)
            if span_counts[span] > 1
            for offset in range(window)
        }
        deduped_texts.append(
            " ".join(word for i, word in enumerate(words) if i not in drop_indices)
        )
    return deduped_texts


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def find_components(num_nodes: int, has_edge: Callable[[int, int], bool]) -> list[int]:
    """Label each node with the smallest index in its connected component."""
    labels = list(range(num_nodes))
    for i, j in combinations(range(num_nodes), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def find_near_duplicate_components(
    texts: Sequence[str | None], width: int
) -> list[int]:
    sets = [get_shingles(text, width) for text in texts]
    return find_components(
        len(sets),
        lambda a, b: sets[a]
        and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]),
    )
