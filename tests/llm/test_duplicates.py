"""Line, passage and document duplicates against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from corpus_pipeline import keep_one_of_similar
from tidemark.llm.components import connected_components
from tidemark.llm.line_dedup import LEAST_CHARACTERS, LEAST_WORDS, dedup_lines
from tidemark.llm.passages import remove_repeats, sentences
from tidemark.llm.similar_documents import least_difference, parities, similarity_groups


def one_character_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start:] == b[start + 1:] or len(a) == len(b) and a[start + 1:] == b[start + 1:])


def near(a: list[str], b: list[str]) -> bool:
    if len(a) != len(b) or len(a) < LEAST_WORDS and min(len(" ".join(a)), len(" ".join(b))) < LEAST_CHARACTERS:
        return False
    other = []
    for pair in zip(a, b):
        if pair[0] != pair[1]:
            other.append(pair)
            if len(other) > 1:
                return False
    return len(other) == 1 and one_character_apart(*other[0]) and not re.search("[0-9]", "".join(other[0]))


def without_repeats(texts: dict[int, str | None]) -> dict[int, tuple[str | None, int | None]]:
    """The text left and the number of lines gone, with every line compared with all before it."""
    firsts: dict[str, bool] = {}  # different lines in order, and whether they are near copies
    gone = set()
    for _, text in sorted(texts.items()):
        for line in (text or "").split("\n"):
            if line not in firsts and re.search(r"\S", line):
                words = line.split(" ")
                earlier = [copy for other, copy in firsts.items() if near(words, other.split(" "))]
                firsts[line] = bool(earlier)
                if not all(earlier):
                    gone.add(line)
    out, seen = {}, set(gone)
    for doc, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            if line not in seen:
                kept.append(line)
                if re.search(r"\S", line):
                    seen.add(line)
        out[doc] = (None, None) if text is None else ("\n".join(kept), len(text.split("\n")) - len(kept))
    return out


def test_lines(spark, texts):
    rng = random.Random(9)
    texts = dict(texts)
    for i in range(100, 160):  # slips of one character, some of them in copies of copies
        lines = (texts[i - 100 if i < 140 else i - 20] or "").split("\n")
        at = rng.randrange(len(lines))
        place = rng.randrange(len(lines[at]) + 1)
        lines[at] = lines[at][:place] + rng.choice(["", "q", "7", " "]) + lines[at][place + rng.randint(0, 1):]
        texts[i] = "\n".join(lines)
    rows = [(i, text, 5, "x") for i, text in texts.items()] + [(3, texts[3], 6, "y"), (None, "a\na", 7, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int, line string").repartition(3)
    got = dedup_lines(docs).collect()
    expected = without_repeats(texts) | {None: ("a\na", 0)}
    assert len(got) == len(rows)
    for r in got:
        assert (r["text"], r["n_removed"]) == expected[r["doc_id"]], r["doc_id"]


def test_different_facts_stay(spark):
    text = "\n".join(["The plant made 310 cars in 2019.", "The plant made 310 cars in 2020.", "The plant made 450 cars in 2020.",
                      "Turn the red valve left first.", "Turn the red valve right first.", "| 1 | 0 | 5 | 7 |", "| 0 | 1 | 5 | 7 |",
                      "apples or pears or plums or figs", "apples or plums or pears or figs"])
    rows = [(1, text), (2, "Turn the red valves left first.\nTurn the read valves left first.\n| 1 | 0 | 5 | 8 |"), (3, text)]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (text, 0), 2: ("Turn the read valves left first.\n| 1 | 0 | 5 | 8 |", 1), 3: ("", 9)}


def test_near_copies_with_long_words(spark):
    rng, rows = random.Random(4), []
    for size in [*range(98, 105), 150, 5000, 20_000]:  # made-up words, each with a copy that has one slip
        word = "".join(rng.choices("abcdefghé字😀", k=size))
        at = rng.randrange(size)
        for slip in (word[:at] + "X" + word[at + 1:], word[:at] + word[at + 1:], word[:at] + "X" + word[at:], word[::-1]):
            rows.append((len(rows), f"see {len(rows) // 4} the long {word} here\nsee {len(rows) // 4} the long {slip} here"))
    got = {r["doc_id"]: r["text"].count("see") for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 1 if i % 4 == 0 or i % 4 == 3 else 0 for i, _ in rows}


def test_near_copies_without_spaces(spark):
    line = "这座古老的图书馆收藏了许多珍贵的手稿和地图供人们阅读"
    rows = [(1, line), (2, line.replace("古", "很")), (3, line.replace("古老", "崭新")), (4, "Internationalization guidelines"),
            (5, "Internationalisation guidelines"), (6, "cat"), (7, "car")]
    got = {r["doc_id"]: r["n_removed"] for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0, 5: 1, 6: 0, 7: 0}


@pytest.mark.parametrize("size, percent", [(4, 85), (2, 60)])
def test_similar_documents(docs, texts, size, percent):
    sets = {}
    for doc, text in texts.items():
        words = (text or "").lower().encode().split()
        n = min(size, len(words))
        sets[doc] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_groups(docs, size, percent).collect()}
    assert got == {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_pipeline_drops_near_copies(spark):
    words = [f"w{i}" for i in range(50)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:25] + ["other"] + words[26:])), (3, "a text of its own")]
    kept = keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_parities_never_exceed_the_difference():
    rng = np.random.default_rng(3)
    for n, m, shared in [(0, 5, 0), (40, 40, 40), (300, 310, 290), (900, 5000, 700), (2000, 2000, 0)]:
        grams = rng.integers(0, 1 << 63, n + m - shared, dtype=np.uint64)
        x, y = parities(grams[:n]), parities(grams[n - shared:])
        least = least_difference(x, y)
        assert least == least_difference(y, x) <= n + m - 2 * shared
        assert (least == 0) == (n == m == shared)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_repeated_passage_stays_once(spark):
    passage = " ".join(f"word{i} and more words here." for i in range(12))
    rows = [(1, "Start one. " + passage + " End one."), (2, "Other start. " + passage + " Other end."), (3, passage),
            (4, "Short text. Short text."), (5, None), (6, "")]
    got = {r["doc_id"]: r["text"] for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "Other start. Other end.", 3: "", 4: rows[3][1], 5: None, 6: ""}


def test_repeat_goes_up_to_both_its_ends(spark):
    long = " ".join(f"long{i}" for i in range(30)) + "."
    passage = f"Short start here. {long} Short end here."
    rows = [(1, f"Before it. {passage} After it."), (2, passage), (3, f"Something else. {passage} Another thing.")]
    got = {r["doc_id"]: r["text"] for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "", 3: "Something else. Another thing."}


def test_sentences_cover_the_text(texts):
    for text in filter(None, texts.values()):
        assert "".join(text[a:b] for a, b in sentences(text)) == text


def test_empty_table(docs):
    none = docs.where("false")
    assert dedup_lines(none).count() == similarity_groups(none).count() == remove_repeats(none).count() == 0
