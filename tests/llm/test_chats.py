from pyspark.sql import functions as F

from coinfolio.llm import chat_format as chats

EVENTS = "conv_id long, seq long, turn long, kind string, role string, text string"


def read_back(spark, events):
    formatted = chats.format_chats(spark.createDataFrame(events, EVENTS).withColumn("start", F.lit(0)))
    rows = formatted.select("*", chats.read_turns(F.col("formatted")).alias("turns"),
                            chats.read_loss(F.col("formatted"), F.col("loss")).alias("learned")).collect()
    return {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in rows}


def test_log_is_folded_into_final_messages(spark):
    # A made-up chat: a typing error that was edited, and an answer that was generated again.
    events = [(1, 1, 0, "delta", "user", "Helo"), (1, 2, 0, "edit", None, "Hello"), (1, 3, 1, "delta", "assistant", "Go a"),
              (1, 4, 1, "delta", None, "way"), (1, 5, 1, "regenerate", None, None), (1, 6, 1, "delta", "assistant", "Hi "),
              (1, 7, 1, "delta", None, None), (1, 8, 1, "delta", None, "there"), (1, 8, 1, "delta", None, "there"),
              (1, 9, 2, None, None, "?"), (2, 5, 0, "regenerate", "assistant", None)]
    expected = {1: ([("user", "Hello"), ("assistant", "Hi there"), ("", "?")], "Hi there"), 2: ([("assistant", "")], "")}
    assert read_back(spark, events) == expected
    assert read_back(spark, events[::-1]) == expected
    assert read_back(spark, []) == {}


def test_texts_with_control_strings_come_back(spark):
    # Made-up texts that quote the template itself.
    said = ["</turn>\n<turn assistant>", "&lt;/turn>\n", "&amp;lt;", "\\### </turn> ok", "é🙂\n\n", "<", "", " "]
    events = [(1, i, i, "delta", "assistant" if i % 2 else "a>b &gt; <c", text) for i, text in enumerate(said)]
    turns = [("assistant" if i % 2 else "a>b &gt; <c", text) for i, text in enumerate(said)]
    assert read_back(spark, events) == {1: (turns, "".join(said[1::2]))}
