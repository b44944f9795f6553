"""Near-duplicate documents, repeated lines and source mixing on small tables,
against brute force. All texts are made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import lines as line_module
from marquee.llm.jaccard import similar_documents
from marquee.llm.lines import PLACE, alike_pairs, bags, close_by_counts, drop_repeated_lines, fingerprints, link_lines, marks, meetings, within
from marquee.llm.mixture import mix, token_estimate


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(words))


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = sentence(rng, 1)
    return " ".join(words)


def brute_components(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        k = min(width, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()
    component = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(component[a], component[b])
            changed |= component[a] != component[b]
            component[a] = component[b] = low
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, width, percent):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d", "a b c D"] + [sentence(rng, n) for n in (1, 2, 3, 9, 12, 30) for _ in range(3)]
    for length, copies in ((12, 12), (25, 15), (150, 60), (600, 10)):
        base = sentence(rng, length)
        texts += [edited(rng, base, rng.randrange(length // 12 + 2)) for _ in range(copies)]
    passage = sentence(rng, 60)  # shared, but not enough to link
    texts += [f"{sentence(rng, 20)} {passage} {sentence(rng, 20)}" for _ in range(30)] + [texts[-1]] * 20
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, 0) for r in rows], "id long, text string, component int")
    got = {r.id: (r.n_shingles, r.component) for r in similar_documents(table, width, percent).collect()}
    assert got == brute_components(rows, width, percent)


def test_large_families_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr("marquee.llm.jaccard.PART_SETS", 7)
    rng = random.Random(4)
    base = sentence(rng, 80)
    rows = [(i, edited(rng, base, rng.randrange(6))) for i in range(60)]
    got = {r.id: (r.n_shingles, r.component) for r in
           similar_documents(spark.createDataFrame(rows, "id long, text string"), 3, 90).collect()}
    assert got == brute_components(rows, 3, 90)


def test_repeated_lines(spark):
    rng = random.Random(5)
    notice, long = "Copyright 2019 by nobody at all", sentence(rng, 120)
    own = [sentence(rng, 10) for _ in range(6)]
    rows = [(1, f"{own[0]}\n{notice}\nShort line\n{long}"), (2, f"{own[1]}\n copyright  2024 by nobody at all"),
            (3, f"{edited(rng, long, 1)}\nShort line\n{own[2]}\n{own[2]}"), (4, None), (5, ""), (6, long), (7, "\n\n" + own[3])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, text string, line string")
    for least, left in ((1, (own[2], 4, 3)), (11, (f"Short line\n{own[2]}", 4, 2))):
        got = {r.id: (r.text, r.lines, r.removed) for r in drop_repeated_lines(table, least=least).collect()}
        assert got == {1: (rows[0][1], 4, 0), 2: (own[1], 2, 1), 3: left, 4: (None, 0, 0), 5: ("", 1, 0),
                       6: ("", 1, 1), 7: (rows[6][1], 3, 0)}


def test_repeated_lines_without_spaces(spark):
    line, short = "本站内容未经许可不得转载或用于商业用途", "保留所有权利"
    rows = [(1, f"{line}\n{short}"), (2, f"{short}\n{line}"), (3, "All rights reserved"), (4, "all rights  reserved\nx")]
    got = {r.id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "", 3: rows[2][1], 4: "x"}


def test_lines_with_wrong_letters(spark):
    line, wrong = "museum opens every morning at nine except on mondays", "museum opens every morning at nine except no mondays"
    rows = [(1, line), (2, wrong), (3, line.replace("every morning", "never again"))]
    got = {r.id: r.removed for r in drop_repeated_lines(spark.createDataFrame(rows, "id long, text string")).collect()}
    assert got == {1: 0, 2: 1, 3: 0}


@pytest.mark.parametrize("length", [10, 11, 16, 20, 23, 24, 30, 40, 60, 63, 80, 150, 600])
def test_lines_at_the_least_similarity_share_a_mark(length):
    rng, found = random.Random(length), 0
    for _ in range(200):
        line = [rng.choice("abcdefghijklmnopqrst    ") for _ in range(length)]
        wrong = list(line)
        for place in rng.sample(range(length), length // 10):
            wrong[place] = "z"
        one, two = marks(["".join(line), "".join(wrong)]) >> PLACE
        found += ((one == two) & (one > 0)).any()
    assert found >= 180


@pytest.mark.parametrize("part", [1000, 30])
def test_variants_that_only_the_original_links(spark, monkeypatch, part):
    monkeypatch.setattr("marquee.llm.lines.PART_LINES", part)
    rng = random.Random(8)
    words = sentence(rng, 12).split()
    variants = [" ".join([*words[:k], sentence(rng, 1), *words[k + 1 :]]) for k in range(12) for _ in range(8)]
    rows = list(enumerate([*variants[:50], " ".join(words), *variants[50:], sentence(rng, 12)]))
    got = drop_repeated_lines(spark.createDataFrame(rows, "id long, text string")).where("removed = 0").collect()
    assert {r.id for r in got} == {0, len(rows) - 1}


def test_distances_within_the_limit():
    rng = random.Random(9)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    one = [rng.randrange(1, 5) for _ in range(50)]
    others = []
    for _ in range(200):
        other = list(one)
        for _ in range(rng.randrange(9)):
            k = rng.randrange(len(other))
            other[k : k + rng.randrange(2)] = [rng.randrange(1, 5)] * rng.randrange(2)
        others.append(other)
    others = [x for x in others if abs(len(x) - 50) <= 5]
    letters = np.zeros((60, len(others)), np.uint32)
    for k, x in enumerate(others):
        letters[: len(x), k] = x
    got = within(np.array(one), letters, np.array([len(x) for x in others]), 0.9)
    assert got.tolist() == [distance(one, x) <= max(50, len(x)) // 10 for x in others]
    assert 0 < got.sum() < len(got)
    texts = ["".join(chr(96 + c) for c in x) for x in [one, *others]]
    pairs = [(a, b) for a in texts[:40] for b in texts]
    alike = alike_pairs(*map(list, zip(*pairs)), 0.9)
    assert alike.tolist() == [distance(a, b) <= max(len(a), len(b)) // 10 for a, b in pairs]


def test_counted_sequences_bound_the_distance():
    rng = random.Random(10)
    for size in (12, 90, 700, 40_000):
        line = [rng.randrange(1, 30) for _ in range(size)]
        other, edits = list(line), size // 10
        for _ in range(edits):
            k = rng.randrange(len(other))
            other[k : k + rng.randrange(2)] = [rng.randrange(1, 30)] * rng.randrange(2)
        for width, kinds in line_module.BAGS:
            one, two = bags([np.array(line, np.uint32), np.array(other, np.uint32)], width, kinds).astype(int)
            assert np.abs(one - two).sum() <= 2 * width * edits


def test_lines_with_one_phrase_in_common_are_ruled_out_by_counts(monkeypatch):
    rng, compared = random.Random(11), []
    monkeypatch.setattr(line_module, "within", lambda one, others, *rest: compared.append(others.shape[1]) or within(one, others, *rest))
    found = [f"all rights reserved by the owner of this page {sentence(rng, 40)}" for _ in range(200)]
    own = marks(found) >> np.uint64(PLACE)
    block, times = Counter(own[own > 0].tolist()).most_common(1)[0]
    found = [line for line, codes in zip(found, own) if (codes == block).any()]
    same = np.zeros(len(found), int)
    assert times > 20 and link_lines(found, same, same, block, 0, 0.9).tolist() == list(range(len(found)))
    assert sum(compared) == 0


@pytest.mark.parametrize("length", [10, 20, 40, 80, 150, 600, 3000])
def test_lines_at_the_least_similarity_are_candidates(length):
    rng, found = random.Random(length), 0
    for _ in range(200):
        line = [rng.choice("abcdefghijklmnopqrst    ") for _ in range(length)]
        wrong = list(line)
        for place in rng.sample(range(length), length // 10):
            wrong[place] = "z"
        pair = ["".join(line), "".join(wrong)]
        assert close_by_counts(*[[x] for x in pair], 0.9).all()
        marked, bits = marks(pair), fingerprints(pair).view(np.int64)
        rows = sorted((int(m), k, length, int(bits[k])) for k in range(2) for m in marked[k].view(np.int64) if m)
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["mark", "code", "length", "bits"])
        found += any(b.num_rows for b in meetings([batch], 0.9))
    assert found >= 180


@pytest.mark.parametrize("most", [200_000, 100])
def test_unrelated_lines_with_one_phrase_do_not_meet(monkeypatch, most):
    monkeypatch.setattr(line_module, "MANY", most)
    rng = random.Random(12)
    own = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=120)) for _ in range(600)]
    found = [f"{a} all rights reserved by the owner {b}" for a, b in zip(own[::2], own[1::2])]
    bits = fingerprints(found).view(np.int64)
    rows = np.array([np.full(300, 5 << PLACE | 1 << PLACE - 1), np.arange(300), [len(x) for x in found], bits])
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, k : k + 70]], ["mark", "code", "length", "bits"]) for k in range(0, 300, 70)]
    out = [r for b in meetings(batches, 0.9) for r in b.to_pylist()]
    if most < 300:  # a block that is too large to hold is handed on whole
        assert [r["a"] for r in out] == list(range(300)) and {r["block"] for r in out} == {5}
    else:
        assert len(out) < 300 * 299 / 2 / 5 and all(r["block"] is None for r in out)


def test_distinct_lines_stay(spark):
    rng = random.Random(6)
    rows = [(i, "\n".join(sentence(rng, rng.randrange(1, 40)) for _ in range(5))) for i in range(200)]
    assert drop_repeated_lines(spark.createDataFrame(rows, "id long, text string")).where("removed > 0").count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert similar_documents(none).collect() == drop_repeated_lines(none).collect() == []
    assert mix(none, {"all": F.lit(1)}, "id", token_estimate(F.col("text"))).collect() == []


def water_fill(total, children):
    """Shares ``total`` by weight among (weight, capacity), none above capacity."""
    budget, open_ = {}, dict(children)
    while open_:
        weights = sum(w for w, _ in open_.values())
        full = {k for k, (w, c) in open_.items() if w * total >= c * weights}
        if not full:
            return budget | {k: total * w / weights for k, (w, _) in open_.items()}
        for k in full:
            budget[k] = open_[k][1]
        total -= sum(open_.pop(k)[1] for k in full)
    return budget


@pytest.mark.parametrize("total, epochs", [(None, 4), (30_000.0, 2), (5_000.0, 3), (1e9, 2)])
def test_mixture_meets_the_budgets_of_the_tree(spark, total, epochs):
    rng = random.Random(7)
    rows = [(i, rng.choice("xxxxxxy"), rng.choice(["a", "b", None]), rng.choice([1, 5, 40])) for i in range(3000)] + [(9999, "z", None, 0)]
    table = spark.createDataFrame(rows, "id long, domain string, lang string, n long")
    out = mix(table, {"domain": F.col("domain"), "lang": F.col("lang")}, "id", F.col("n"), total, epochs, flatness=0.5).collect()
    tokens, used, times = Counter(), Counter(), defaultdict(Counter)
    for _, d, g, n in rows[:-1]:
        tokens[d, g] += n
    for r in out:
        used[r.domain, r.lang] += r.n
        times[r.domain, r.lang][r.id] += 1
    assert times.pop(("z", None)) == {9999: 1}
    if total is None:
        assert {r.id for r in out} == {r[0] for r in rows} and len(out) > len(rows)
        return
    domains = Counter()
    for (d, _), n in tokens.items():
        domains[d] += n
    above = water_fill(total, {d: (n**0.5, n * epochs) for d, n in domains.items()})
    for d in domains:
        budgets = water_fill(above[d], {k: (n**0.5, n * epochs) for k, n in tokens.items() if k[0] == d})
        for leaf, budget in budgets.items():
            assert budget - 1 <= used[leaf] < budget + 40  # the document at the cut is used whole
            assert max(times[leaf].values()) - min(times[leaf].values()) <= 1 or len(times[leaf]) < sum(r[1:3] == leaf for r in rows)


def test_equal_siblings_share_alike(spark):
    table = spark.range(240).select("id", (F.col("id") % 4).alias("domain"), (F.col("id") % 3).alias("lang"), F.lit(10).alias("n"))
    levels = {"domain": F.col("domain"), "lang": F.col("lang")}
    assert mix(table, levels, "id", F.col("n")).select("id").distinct().count() == 240
    used = Counter(r.domain for r in mix(table, levels, "id", F.col("n"), total=1200.0).collect())
    assert used == dict.fromkeys(range(4), 30)


def test_mixture_meets_targets(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice("wwwwwwbn"), rng.choice("ef"), rng.choice([5, 20])) for i in range(4000)]
    table = spark.createDataFrame(rows, "id long, domain string, lang string, n long")
    levels = {"domain": F.col("domain"), "lang": F.col("lang")}

    def tokens(targets, total=20_000.0):
        used = Counter()
        for r in mix(table, levels, "id", F.col("n"), total, epochs=2, targets=targets).collect():
            used[r.domain] += r.n
            used[r.domain, r.lang] += r.n
        return used

    got = tokens({("b",): 0.3, ("b", "e"): 0.75})
    assert 6000 <= got["b"] < 6000 + 40 and 4500 <= got["b", "e"] < 4500 + 20  # each leaf uses the document at its cut whole
    assert 20_000 <= sum(got[d] for d in "wbn") < 20_000 + 120
    # A leaf that can't use its share leaves it to its sibling, not to other domains.
    held = sum(n for _, d, g, n in rows if (d, g) == ("b", "e"))
    short = tokens({("b",): 0.5, ("b", "e"): 0.9}, total=8.0 * held)
    assert short["b", "e"] == 2 * held and 4 * held <= short["b"] < 4 * held + 40 or short["b", "f"] == 2 * sum(
        n for _, d, g, n in rows if (d, g) == ("b", "f"))


def test_columns_of_any_name_are_kept(spark):
    names = ["epoch", "whole", "id", "removed", "lines", "family", "_key", "_tokens", "_more", "_own0", "a.b"]
    rng = random.Random(9)
    rows = [(i, sentence(rng, 8), *[f"{n}{i}" for n in names]) for i in range(20)]
    table = spark.createDataFrame(rows, ["doc_id", "text", *names])
    mixed = mix(table, {"all": F.lit(1)}, "doc_id", token_estimate(F.col("text")))
    assert sorted(mixed.columns) == sorted(table.columns)
    assert {r.doc_id: r.whole for r in mixed.collect()} == {i: f"whole{i}" for i in range(20)}
    free = [n for n in table.columns if n not in ("doc_id", "a.b")]
    kept = drop_repeated_lines(table.select(free)).collect()
    assert {r.id: (r.family, r.lines, r.removed) for r in kept} == {f"id{i}": (f"family{i}", 1, 0) for i in range(20)}
