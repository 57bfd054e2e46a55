"""Spelling variants, phrases and repeated lines against plain Python, on small rows that each test makes up."""

import random
import re
from collections import Counter, defaultdict

from bankscope.llm import collocations, jaccard, mixing, repeated_lines, spelling

SCHEMA = "doc_id long, text string, lang string, n string, line string, word string, holder string"


def table(spark, rows):
    """Documents (doc_id, text, lang) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "y", "z", "w") for row in rows], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_forms(counts, lead=10):
    near, holes = defaultdict(set), defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            rest = word[:i] + word[i + 1:]
            if rest in counts:
                near[word].add(rest)
                near[rest].add(word)
            holes[i, rest].add(word)
    for group in holes.values():
        for word in group:
            near[word] |= group - {word}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= lead * counts[w]}
    out = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, n, len(near[word]), counts.get(form.get(word)))
    return out


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(3)
    counts = {}
    for size in (1, 2, 3, 7, 8):
        for _ in range(120):
            counts["".join(rng.choice("abé") for _ in range(size))] = rng.choice([2, 3, 5, 30, 400, 5000])
    counts |= {"a" * 3000: 2, "a" * 3001: 40}  # a very long word, and the same with one letter more
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.usual_forms(words).collect()}
    assert got == expected_forms(counts)


def test_words_are_runs_of_letters_counted_over_all_texts(spark):
    texts = [None, "", "Straßen strAßen, ÉCLAIRS éclairs ÉCLAIRS", "short it's; abcdefg_abcdefg1abcdef", "x" * 9000, "x" * 9000]
    docs = table(spark, [(i, t, None) for i, t in enumerate(texts)])
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]{7,}", lower(t)))
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert got == {w: n for w, n in expected.items() if n >= 2} and got["abcdefg"] == 2 and got["Éclairs"] == 2


def test_no_words_no_variants(spark):
    assert spelling.usual_forms(spelling.word_counts(table(spark, [(1, None, "en")]).limit(0))).count() == 0


def expected_collocations(rows, most, least, top):
    found, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, most + 1):
                found[lang or "und"].update(zip(*(words[i:] for i in range(k)), strict=False))
    out = set()
    for lang, f in found.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in phrases.items():
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        free = sorted(s for s in scored if tuple(s[2].decode().split(" ")) not in held)
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(free[:top], 1)}
    return out


def test_collocations_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(None, None, None), (1, "", "en"), (1, " \t\n..", "en"), (2, "A a a a a a a a", "en"), (3, "new  york\tcity " * 400, None)]
    for i in range(60):
        words = [rng.choice(["new", "York", "city", "é", "a", "b", "c.", "d\x0b", "e f"]) for _ in range(120)]
        rows.append((i, " ".join(words + ["Only Together Here"] * (i % 2)), rng.choice(["en", "und", None])))
    for top in (2000, 3):
        got = collocations.collocations(table(spark, rows).repartition(4), least=20, top=top).collect()
        assert {tuple(r) for r in got} == expected_collocations(rows, 5, 20, top) and len(got) > 5
    assert collocations.collocations(table(spark, rows).limit(0)).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(7)
    lines = [f"A line that {c} documents have" for c in "many several Some few".split()] + ["short", "", "é" * 19, "É" * 20, "é" * 20]
    rows = [(None, "a line that many documents have", None), (5, None, None), (5, "", None),
            (6, ("a very long text with one line " * 3000 + "\n") * 2, None)] * 2
    for i in range(40):
        own = [rng.choice(["", " ", "\t\x0b"]) + rng.choice(lines) + rng.choice(["", "\r", "  "]) for _ in range(rng.randrange(6))]
        rows.append((i, "\n".join([*own, f"this line is the own one of document {i}"]), None))
    key = {id(r): [lower(x.strip(" \t\n\x0b\x0c\r")) for x in (r[1] or "").split("\n")] for r in rows}
    holders = defaultdict(list)
    for row in rows:
        for line in set(key[id(row)]):
            holders[line].append(-1 if row[0] is None else row[0])
    expected = []
    for row in rows:
        own = -1 if row[0] is None else row[0]
        before = (row[1] or "").split("\n")
        kept = [x for x, k in zip(before, key[id(row)], strict=True)
                if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == own]
        expected.append((row[0], "\n".join(kept), len(before), len(before) - len(kept)))
    got = [tuple(r) for r in repeated_lines.drop_repeated_lines(table(spark, rows).repartition(3)).collect()]
    assert Counter(got) == Counter(expected) and sum(r[3] for r in got) > 50
    assert repeated_lines.drop_repeated_lines(table(spark, rows).limit(0)).count() == 0


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Words of each source: by weight, no source above twice its size, what is over shared out again."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def test_every_row_takes_its_own_part_of_the_mix(spark):
    rng = random.Random(11)
    # Ids are repeated and missing on purpose, with equal and with different texts.
    rows = [(rng.choice([None, 1, 2, i]), " ".join(["w"] * rng.randrange(0, 900)), rng.choice([None, "a", "b", "b", "b", "c"])) for i in range(80)]
    rows += [(7, "w " * 20_000, "a"), (7, "w " * 20_000, "a"), (None, None, "d")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, slot string, key long")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = expected_targets(sizes)
    got = mixing.mix_sources(docs)[0].collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len((t or "").split())) for i, t, _ in rows)
    assert all(r.taken <= 2 * r.size and bool(r.slots) == (r.taken > 0) for r in got)
    taken = Counter()
    for r in got:
        taken[r.target] += r.taken
    for target in set(targets.values()):
        sources = [s for s in targets if abs(targets[s] - target) < 1e-6]
        assert abs(sum(n for t, n in taken.items() if abs(t - target) < 1e-6) - target * len(sources)) <= len(sources)
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(docs).count() > 0


def test_documents_without_an_id_are_linked(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, "en"), (None, text + " x", "en"), (None, text + " y", "en"), (None, "quite another text of some words", "en"), (9, "a b", "en")]
    got = Counter((r.doc_id, r.component_id) for r in jaccard.similar_groups(table(spark, rows)).collect())
    assert got == Counter({(3, 3): 1, (None, 3): 2, (None, None): 1, (9, 9): 1})
