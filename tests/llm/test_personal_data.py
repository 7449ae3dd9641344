import random
import re

from fgledger.llm import personal_data

from .rows import documents, prose, texts

# All addresses, numbers and names here are made up for the test.


def plain(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        total = sum(sum(map(int, str(int(d) * (1 + k % 2)))) for k, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return sorted(out)


def test_patterns_equal_plain_ones():
    r = random.Random(3)
    for _ in range(4000):
        text = "".join(r.choice(["a", "b.", "@", "@x.de", "_", "1", "255", "256", ".", "0.0.7", "-", " ", "+", "+49 (30)", "4111 1111 1111 1111", "é", "🎉"]) for _ in range(r.randint(1, 14)))
        assert personal_data.pattern_spans(text) == plain(text), text
    assert personal_data.pattern_spans("x" * 200_000 + "1" * 200_000 + "@") == []


def test_words_that_give_values_away_are_marked(spark):
    name = lambda k: f"{prose(k, 30)} write to Quillbert {prose(k + 50, 2)} at q.bert@example.org {prose(k + 90, 30)}"
    docs = [*texts(), *(name(k) for k in range(6)), prose(70, 60) + " other@example.org " + prose(71, 20), *(prose(k, 200) + " write to me at home" for k in range(200, 220))]
    found = personal_data.find_personal_data(documents(spark, docs))
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(docs)
    for k, text in enumerate(docs):
        assert [(x["start"], x["kind"], x["end"]) for x in rows[k].base] == plain(text or "")
        marked = {text[x["start"]:x["end"]] for x in rows[k].added}
        assert ("Quillbert" in marked) == ("Quillbert" in (text or "")) and not marked & {"write", "home"}
    clean = {r.doc_id: r.text for r in personal_data.redact(documents(spark, docs), found).collect()}
    n = len(texts())
    assert "[email]" in clean[n] and "[term]" in clean[n] and "Quillbert" not in clean[n] and clean[0] is None
    assert clean[n + 6] == docs[n + 6].replace("other@example.org", "[email]")


def test_words_that_give_values_away_are_marked_wherever_they_stand(spark):
    near = lambda k: f"QUILLBERT\n{prose(k, 40)} é write to Quillbert at q.bert@example.org {prose(k + 90, 40)} quillbert"
    docs = [*(near(k) for k in range(6)), prose(80, 30) + " says Quillbert, not quillbert@example.com", *(prose(k, 200) for k in range(200, 230)), None, ""]
    table = documents(spark, docs)
    found = personal_data.find_personal_data(table.union(table.where("doc_id = 1")))
    rows = {r.doc_id: r for r in found.collect()}
    for k, text in enumerate(docs):
        want = [m.span() for m in re.finditer(r"(?i)quillbert(?!@)", text or "")]
        assert [(x["start"], x["end"]) for x in rows[k].added if text[x["start"]:x["end"]].lower() == "quillbert"] == want
    clean = [r.text or "" for r in personal_data.redact(table, found).collect()]
    assert len(clean) == len(docs) and not any("quillbert" in t.lower() for t in clean)


def test_an_empty_table_has_no_personal_data(spark):
    assert personal_data.find_personal_data(documents(spark, [""]).where("false")).count() == 0
