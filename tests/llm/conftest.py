import math

import pytest

from tests.llm.corpora import apply_random_edits, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """A synthetic corpus of edge cases: duplicates, nulls, blanks, ties and one very long text."""
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    page = f"<p>{generate_text(3, 300)}é</p>"
    texts = [None, "", " \t\n", "12 34", "Kato", "kato"]
    texts += [
        base,
        base,
        base.replace(" ", "\n ") + "\x0b",
        apply_random_edits(base, 1, 2),
    ]
    texts += [f"{generate_text(4, 90)} {passage}", f"{passage} {generate_text(5, 90)}"]
    texts += ["ka " * 500, "a b \x1c c\x85", generate_text(6, 40_000)]
    documents = [
        (n, text, "ka" if n % 4 else None, [None, "a", "b"][n % 3], None)
        for n, text in enumerate(texts)
    ]
    documents += [
        (n, generate_text(n, 80, "sh"), "sh", "a", 0) for n in range(100, 130)
    ]
    documents += [
        (n, generate_text(n, 80, "ka"), "ka", "c", 0) for n in range(200, 230)
    ]
    bodies = [
        None,
        "",
        page,
        page,
        page + " ",
        page,
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0],
        [1.0, 0.0],
        [3.0, 1.0],
    ]
    vectors += [[3.0, 2.2], [-1.0, 0.0], [1.0, 0.0, 0.0], [1e-30, -0.0], [3e38, 1.0]]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=documents,
        pages=[
            (n, f"http://example.com/{n}" if n % 3 else None, html)
            for n, html in enumerate(bodies)
        ],
        embeddings=[
            (n, vector, [1, 2, None][n // len(vectors)])
            for n, vector in enumerate(vectors * 3)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
