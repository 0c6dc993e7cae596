"""Conversations come back exactly from messages that quote each other. All messages are made up."""

import pytest

from lotline.llm.quotations import link_quotations


@pytest.fixture(scope="module")
def linked(spark):
    rows = [
        (10, "ann", "Shall we meet on Monday?"),
        (11, "bob", "> Shall we meet on Monday?\n\nYes."),
        (12, "ann", "> > Shall we meet on Monday?\n> \n> Yes.\n\nGood, at nine then."),
        (20, "cat", "Is the report done?"),
        (21, "dan", "> Is the report done?\n\nYes."),
        (22, "cat", ">> Is the report done?\n> Yes.\nSend it, please."),
        (23, "eve", "> is the  REPORT done?\nNot by me."),
        (30, "fay", "First point.\nSecond point, a long one.\nThird."),
        (31, "gus", "Agreed:\n> Second point, a long one.\nBut not the rest."),
        (40, "hal", "> Words that nobody wrote\nStrange."),
        (41, "ida", None),
        (42, None, ""),
        (43, "ida", "> Is the report done?"),
        (43, "ida", "> Is the report done?"),
        (None, "joe", "> Is the report done?\nLost."),
    ]
    return {row.message_id: row for row in link_quotations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()}


def test_equal_answers_are_told_apart_by_what_they_answer(linked):
    places = {i: (linked[i].conversation_id, linked[i].turn, linked[i].parent_id) for i in (10, 11, 12, 20, 21, 22, 23)}
    assert places == {10: (10, 0, None), 11: (10, 1, 10), 12: (10, 2, 11), 20: (20, 0, None), 21: (20, 1, 20), 22: (20, 2, 21), 23: (20, 1, 20)}


def test_a_shortened_quotation_is_enough(linked):
    assert linked[31].parent_id == 30
    assert linked[31].text == "Agreed:\nBut not the rest."


def test_messages_without_a_known_quotation_begin_conversations(linked):
    assert all(linked[i].turn == 0 and linked[i].conversation_id == i for i in (40, 41, 42))
    assert linked[43].parent_id == 20


def test_no_message_is_lost(linked):
    """One without an id is a conversation of its own."""
    assert len(linked) == 14
    assert (linked[None].conversation_id, linked[None].turn, linked[None].parent_id) == (None, 0, None)


def test_repeated_ids_are_messages_of_their_own(spark):
    rows = [(1, "ann", "Who has the key?"), (1, "bob", "Who took the map?"), (2, "cat", "> Who took the map?\nI did."), (2, "cat", "> Who took the map?\nI did.")]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()
    assert sorted((row.message_id, row.role, row.parent_id, row.turn) for row in found if row.message_id == 2) == [(2, "cat", 1, 1)] * 2
    assert len(found) == 4


def test_a_reply_to_a_missing_message_joins_the_nearest_known_one(spark):
    rows = [
        (1, "ann", "Who has the key?"),
        (2, "bob", "> Who has the key?\nThe porter has it."),
        (5, "cat", ">>>> Who has the key?\n>>> The porter has it.\n>> A lost answer.\n> Another lost one.\nThanks, all."),
    ]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()
    assert {row.message_id: (row.conversation_id, row.parent_id) for row in found} == {1: (1, None), 2: (1, 1), 5: (1, 2)}


def test_long_conversations_and_empty_tables(spark):
    rows = [(i, f"> message {i - 1}\nmessage {i}" if i else "message 0") for i in range(100)]
    messages = spark.createDataFrame([(i, "x", text) for i, text in rows], "message_id long, role string, text string")
    assert all(row.turn == row.message_id and row.conversation_id == 0 for row in link_quotations(messages).collect())
    assert link_quotations(messages.limit(0)).isEmpty()
