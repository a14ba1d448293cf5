"""Question and answer jobs: validate questions, cut raw replies into sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmill.functions import text as T
from sigmill.session import materialize
from sigmill.sources import readers


def prepared_questions(questions: DataFrame) -> DataFrame:
    return questions.select(
        "request_id", T.question_accepted("question").alias("accepted"),
        T.quoted_prompt("question").alias("prompt"), T.question_error("question").alias("error"))


def extracted_answers(replies: DataFrame) -> DataFrame:
    return replies.select("request_id", "replied_at",
                          F.coalesce(T.has_marker("reply"), F.lit(False)).alias("has_marker"),
                          T.answer_text("reply").alias("answer"))


def sections(answers: DataFrame, keep=("request_id", "replied_at")) -> DataFrame:
    """One row per section of each answer, numbered from 0; null answers give none."""
    return answers.select(*keep, F.posexplode(T.split_literal("answer"))
                          .alias("section_no", "section"))


def answered_sections(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Sections of every reply to an accepted question, with the quoted prompt."""
    accepted = (prepared_questions(questions).where("accepted")
                .select(F.col("request_id").alias("_q_id"), "prompt"))
    answers = extracted_answers(replies)
    paired = answers.join(accepted, answers["request_id"] == accepted["_q_id"])
    return sections(paired, keep=("request_id", "replied_at", "prompt")).select(
        "request_id", "replied_at", "prompt", F.col("section_no").cast("int"), "section")


def prepare_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each question and quote the accepted ones."""
    return prepared_questions(readers.read_questions(spark, folder))


def extract_answer(spark: SparkSession, folder: str) -> DataFrame:
    """The answer part of each raw reply, after its last success marker."""
    return extracted_answers(readers.read_replies(spark, folder))


def split_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Each extracted answer cut into ordered sections at the literal separator."""
    return sections(extracted_answers(readers.read_replies(spark, folder))).select(
        "request_id", "replied_at", F.col("section_no").cast("int"), "section")


def rejected_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions turned away, with the error text the page shows."""
    return prepared_questions(readers.read_questions(spark, folder)).where(~F.col("accepted"))


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted questions paired with their replies, one row per answer section.

    Writes the answers table, which is returned, and the list of rejected questions.
    """
    materialize(rejected_questions(spark, folder), "rejected_questions")
    return materialize(answered_sections(readers.read_questions(spark, folder),
                                         readers.read_replies(spark, folder)), "answers")
