import random

from procurelens.llm.line_dedup import remove_repeats, repeated_passages

PASSAGE = " ".join(f"Sentence {n} of a passage that several documents share." for n in range(6))


def test_later_copies_go_and_the_first_stays(documents):
    table = documents([
        (1, f"One begins here.\n{PASSAGE}\nOne ends here."),
        (2, f"Zwei 🙂 beginnt. {PASSAGE.upper()}  Two ends here."),
        (3, f"Three has only one sentence of it. {PASSAGE[:50]}"),
        (4, f"{PASSAGE}\n{PASSAGE}"),
    ])
    texts = {r.doc_id: r.text for r in table.collect()}
    clean = {r.doc_id: r for r in remove_repeats(table).collect()}
    assert clean[1].text == texts[1] and clean[3].text == texts[3] and clean[900].text is None
    assert clean[2].text == "Zwei 🙂 beginnt. Two ends here."
    assert clean[4].text == ""
    (span,) = clean[2].removed
    assert texts[2][: span.start] + texts[2][span.end :] == clean[2].text
    assert {(r.doc_id, r.kept_doc_id, r.n_words) for r in repeated_passages(table).collect()} == {(2, 1, 54), (4, 1, 108)}


def test_repeated_and_missing_rows(documents, none):
    twin = documents([(7, PASSAGE), (7, PASSAGE)])
    assert repeated_passages(twin).collect() == []
    assert remove_repeats(twin).count() == twin.count()
    assert repeated_passages(none).collect() == []


def words(name, count):
    return " ".join(f"{name}{n}" for n in range(count))


def test_passages_that_begin_and_end_inside_sentences(documents):
    short = " ".join(f"{word}." if n % 17 == 8 else word for n, word in enumerate(words("short", 51).split()))
    long, tail = words("long", 60), words("tail", 39)
    table = documents([
        (1, f"First {short} goes on. Then {long} goes on. And {tail} goes on."),
        (2, f"Here {short} ends. There {long} ends. But {tail} ends."),
        (3, f"Only {words('long', 30)} {words('more', 15)} is new."),
        (4, f"Twice {words('own', 45)} and {words('own', 45)} in one."),
    ])
    clean = {r.doc_id: r.text for r in remove_repeats(table).where("size(removed) > 0").collect()}
    assert clean == {2: f"Here ends. There ends. But {tail} ends.", 4: f"Twice {words('own', 45)} and in one."}


def test_a_passage_goes_though_its_beginning_is_older(documents):
    passage = words("shared", 55)
    table = documents([(1, f"Old {words('shared', 39)} text"), (2, f"Kept {passage} here"), (3, f"Later {passage} there")])
    assert [(r.doc_id, r.kept_doc_id, r.n_words) for r in repeated_passages(table).collect()] == [(3, 2, 55)]


def test_removed_words_equal_those_of_a_comparison_of_all_runs(documents):
    rng = random.Random(4)
    base = [f"w{n}" for n in range(400)]
    rows = []
    for i in range(40):
        text = [f"own{i}x{n}" for n in range(20)]
        for _ in range(3):
            begin = rng.randrange(340)
            text += base[begin : begin + rng.randrange(5, 60)] + [f"own{i}y{rng.random()}"]
        rows.append((i, " ".join(text)))
    first, expected = {}, {}
    for i, text in rows:
        text = text.split()
        runs = [tuple(text[k : k + 12]) for k in range(len(text) - 11)]
        places = [first.setdefault(run, (i, k)) for k, run in enumerate(runs)]
        gone = {k + j for k, (at, place) in enumerate(places) if at != i or place + 12 <= k for j in range(12)}
        expected[i] = " ".join(word for k, word in enumerate(text) if k not in gone)
    found = {r.doc_id: r.text.strip() for r in remove_repeats(documents(rows, odd=False), 12).collect()}
    assert found == expected
