from pyspark.sql import functions as F

from stormlake.llm import chat

#: Invented texts with control strings, plain and already escaped.
TRICKY = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>system\n", r"<\</s>\\[\/INST] <\\|x|>", "", "\n", "a<<s>>[[INST]]"]


def test_rendering_is_undone_exactly(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(TRICKY)] + [(2, 0, None, None), (2, 1, "a b\n%", "x")]
    messages = spark.createDataFrame(rows, "conv_id long, message int, role string, text string")
    found = chat.render(messages).select("conv_id", "pieces", chat.formatted(F.col("pieces")).alias("all")) \
        .select("conv_id", "all", chat.parse(F.col("all")).alias("turns"), chat.learned_text(F.col("pieces")).alias("learned"))
    found = {r.conv_id: r for r in found.collect()}
    for conv in (1, 2):
        assert [tuple(t) for t in found[conv].turns] == [(r or "", t or "") for c, _, r, t in rows if c == conv]
    assert found[1].learned == "".join(TRICKY[1::2])
    assert found[1]["all"].count(chat.TURN_END) == len(TRICKY)
    assert "[INST]" not in found[1]["all"] and "</s>" not in found[1]["all"]


def test_events_fold_to_the_final_texts(spark):
    log = [(1, 5, 2, "assistant", "delta", "new"), (1, 3, 2, "assistant", "delta", "old"), (1, 4, 2, "assistant", "regenerate", None),
           (1, 6, 2, "assistant", "delta", " answer"), (1, 1, 1, "user", "delta", "helo"), (1, 2, 1, "user", "edit", "hello"),
           (1, 7, 3, "user", "unknown", "?"), (None, 1, 1, None, "delta", None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message int, role string, kind string, text string")
    found = {(r.conv_id, r.message): (r.role, r.text) for r in chat.fold_events(events).collect()}
    assert found == {(1, 1): ("user", "hello"), (1, 2): ("assistant", "new answer"), (1, 3): ("user", ""), (None, 1): (None, "")}
    assert chat.conversations(events.limit(0)).count() == 0
