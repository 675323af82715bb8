import numpy as np
from pyspark.sql import functions as F

from stormlake.llm import language, lm_score, pii, queries, url_filter

NORTH, SOUTH = ("ka", "to", "mik", "ren", "söl"), ("ba", "lu", "gé", "dor", "zi")


def test_language_of_words_and_texts(spark, prose):
    rows = [(i, prose(i, 60, NORTH if i % 2 else SOUTH), "north" if i % 2 else "south") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id < 60"))
    asked = [(i, t) for i, t, _ in rows[60:]] + [
        (100, None), (101, ""), (102, "12 34 !?"), (103, prose(7, 30, NORTH) + " " + prose(8, 90, SOUTH)),
        (104, prose(9, 40_000, SOUTH).upper())]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert all(found[i].lang_pred == lang and found[i].score > 0.8 for i, _, lang in rows[60:])
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (100, 101, 102))
    assert found[103].lang_pred == "south" and 0.15 < found[103].shares["north"] < 0.35
    assert found[104].lang_pred == "south"


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.learn(docs)).first().lang_pred == "und"
    assert language.identify(docs.limit(0), language.learn(docs.limit(0))).count() == 0


def test_scores_tell_documents_like_the_target_from_others(spark, prose):
    rows = [(i, prose(i, 200, NORTH if i % 2 else SOUTH), i % 2 == 1 and i < 40) for i in range(80)]
    rows += [(90, None, None), (91, "", False), (92, prose(92, 20_000, NORTH), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trusted boolean")
    found = {r.doc_id: r for r in lm_score.score(docs, F.col("trusted")).collect()}
    like = [found[i].difference for i in range(41, 80, 2)]
    unlike = [found[i].difference for i in range(40, 80, 2)]
    assert max(like) < min(unlike) and found[92].difference < min(unlike)
    assert found[90].n_tokens == found[91].n_tokens == 0 and found[90].difference is None
    assert found[1].difference == found[1].target_loss - found[1].background_loss
    assert lm_score.score(docs.limit(0), F.col("trusted")).count() == 0


def test_every_trusted_document_counts_for_the_target(spark, scratch):
    docs = spark.range(60_000).selectExpr("id as doc_id", "concat('w', id % 97, ' v', id % 89) as text")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality", "0 as toxic").write.parquet(f"{scratch}/labels.parquet")
    scores = queries.language_model_scores(spark, scratch)
    assert scores.where("difference = 0").count() == 60_000


def test_rare_words_keep_their_own_counts_in_a_large_corpus(spark):
    rows = [(0, "ka to mi ren " * 100_000, False), (1, "zum glorp", True), (2, "zum glorp", False),
            (3, "quix blat", False), (4, "quix blat", False)]
    found = {r.doc_id: r for r in lm_score.score(spark.createDataFrame(rows, "doc_id long, text string, trusted boolean"),
                                                 F.col("trusted")).collect()}
    assert found[2].difference < 0 < found[4].difference
    assert found[0].n_tokens == 400_000 and found[2].n_tokens == 2


#: Invented contact data.
CONTACTS = "Call +49 170 1234567, write to ann.lee@example.com, host 10.0.0.7 or pay 4111 1111 1111 1111."


def test_patterns_and_repeated_mentions(spark):
    learned = [CONTACTS, "Order 55512 has 3 items.", "In 2019 we sold 12.5 tons."]
    text = f"é {CONTACTS} Later 0170-1234567 rang about order 55512."
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 50_000 + "@" * 50_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs, pii.fit(learned)).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in found[1].matches] == [
        ("phone", "+49 170 1234567"), ("email", "ann.lee@example.com"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111")]
    added = [(s.kind, text[s.start:s.end]) for s in found[1].spans if s not in found[1].matches]
    assert added == [("phone", "0170-1234567")]
    assert not found[2].spans and not found[3].spans and not found[4].spans


def test_numbers_in_groups_are_recognized_again():
    model = pii.fit([CONTACTS, "Order 55512 has 3 items.", "In 2019 we sold 12.5 tons."])
    # Invented phone numbers.
    mentions = ["0170 123 45 67", "01701234567", "(0170) 1234567"]
    text = "Call +49 170 123 45 67. " + " ".join(f"Then 12 {m} rang." for m in mentions)
    (matches, spans), = pii.all_spans([text], model)
    assert [text[a:b].lstrip("(") for a, b, kind in spans if (a, b, kind) not in matches] == [m.lstrip("(") for m in mentions]


def test_numbers_are_judged_in_documents_without_any_match():
    labels = len(pii.KINDS) + 1
    model = pii.SkipChainField(np.zeros((len(pii._shape("", "")), labels)), np.zeros((labels, labels)), np.zeros((labels, labels)))
    model.nodes[7, 1 + pii.KINDS.index("phone")] = 9.0  # a number of 9 to 15 digits is a phone number
    number = "Ring 017-555-7713"  # an invented number
    (_, alone), (_, beside) = pii.all_spans([number, f"{number} at 10.0.0.7"], model)
    assert alone == beside[:1] == [(5, 17, pii.KINDS.index("phone"))]


def test_invalid_numbers_are_dropped():
    assert pii.pattern_spans("1.2.3.256, 4111 1111 1111 1112; +12 345, a@b @c.de") == []


def test_rules_come_before_the_classifier(spark):
    labelled = [(f"http://{w}{i}.test/{i}", w == "casino") for i in range(60) for w in ("casino", "garden")]
    model = url_filter.train(spark.createDataFrame(labelled, "url string, blocked boolean"))
    rules = [url_filter.Rule("net/", "block"), url_filter.Rule("example.net/en/", "allow")]
    urls = ["HTTP://A.Example.NET/en/x?q#f", "http://example.net/de", "http://xnet/", "http://my-casino77.test/9",
            "http://garden9.test/4", None, "no-scheme.net/en/", "http://sub.net"]
    docs = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge(docs, rules, model).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert (found[1].rule, found[1].verdict) == ("net/", "block")
    assert found[2].rule is None and found[7].rule is None
    assert found[3].verdict == "block" and found[4].verdict == "allow"
    assert all((found[i].host, found[i].path, found[i].verdict) == ("", "", "allow") for i in (5, 6))
    assert url_filter.train(spark.createDataFrame([], "url string, blocked boolean")) is None
    assert url_filter.judge(docs, [], None).where("verdict = 'allow'").count() == len(urls)


def test_copies_of_one_text_do_not_crowd_out_a_language(spark, prose):
    texts = [(prose(1, 60, ("el", "la", "ción", "que")), "es")] * 5000 + [(prose(i, 60, ("th", "ing", "ow", "ess")), "en") for i in range(300)]
    assert language.learn(spark.createDataFrame(texts, "text string, lang string")).languages == ["en", "es"]


def test_odd_and_very_long_tokens_of_personal_data():
    zeros = ".".join(["0" * 5000 + "1"] * 4)
    assert pii.pattern_spans(zeros) == [(0, len(zeros), 1)]
    assert pii.all_spans(["a" * 200_000, "\u6f22" * 200_000, "a" * 100_000 + "1"], pii.fit([CONTACTS])) == [([], [])] * 3
