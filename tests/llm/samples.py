"""Small synthetic test corpora, generated from random syllables where possible."""

import random
from collections import defaultdict

COLUMNS = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka lo mi tu ne sa ri po".split(),
    "bb": "sch ung ter ein ber lich gen äu".split(),
    "cc": "ко ла ни ре ст ов ды жу".split(),
}


def prose(seed: int, words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in random_words
    ).strip()


LONG_TEXT = prose(seed=10**6, words=200_000)
# Nulls in every column, blank and very long texts, a duplicate ID, a duplicate row, boundary IDs.
EDGE_CASE_ROWS = [
    (None, prose(1), "aa", "web"),
    (None, None, None, None),
    (1, None, "aa", "web"),
    (2, "", "aa", None),
    (3, " \t\r\n", None, "web"),
    (4, "12 + 34 = 46?", "aa", "web"),
    (5, "𝄞 é́ \0 İß 中文 <|endoftext|>", "aa", "web"),
    (6, LONG_TEXT, "aa", "books"),
    (7, prose(2), "aa", "web"),
    (7, prose(3), "aa", "web"),
    (8, prose(4), "aa", "web"),
    (8, prose(4), "aa", "web"),
    (-(2**63), prose(5), "aa", "web"),
    (2**63 - 1, prose(5), "aa", "web"),
]
# The operators' output and intermediate column names, plus some edge-case names.
CONFLICTING_COLUMNS = """key KEY_ score predicted lang_pred is_toxic fingerprint component_id tree contaminated
    found document position first slot shard row group cluster n_tokens origin tie digest payload
    rank labels a.b""".split()


def create_df(spark, rows, schema=COLUMNS):
    """Create a DataFrame, padding rows that are shorter than the schema with nulls."""
    num_columns = len(schema.split(","))
    return spark.createDataFrame(
        [(*row, *[None] * (num_columns - len(row))) for row in rows], schema
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    """Return the connected components of a small undirected graph."""
    neighbours = defaultdict(set)
    components = set()
    visited = set()
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for node in nodes:
        component, frontier = set(), {node} - visited
        while frontier:
            component |= frontier
            frontier = {
                neighbour for member in frontier for neighbour in neighbours[member]
            } - component
        visited |= component
        components.add(frozenset(component))
    return components - {frozenset()}
