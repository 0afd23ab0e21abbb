"""Themes that recur in the customer feedback of the digital pilot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words that tell how a customer means a statement. They are no themes themselves.
TONES = {
    "complaint": "negative complaint complaints complained disliked hated poor bad annoying weak",
    "praise": "positive praise praised liked loved good great strong excellent",
    "request": "asked ask request requests requested wanted wish wishes suggested",
}
#: Words that carry no theme.
FILLERS = (
    "a about all also an and any are as at be been but by few feedback for from had has have high in interest into is it its "
    "larger many mixed more most much neutral no not of on or other our readers customers users some still than that the their "
    "them there they this to too very was were when which while with would you"
)
STATEMENT_ENDS = r"[.,;:!?\n\r]+|\s(?:and|but)\s"


def pilot_feedback_themes(loaded_pilot: DataFrame, min_months: int = 2) -> DataFrame:
    """What customers of each platform praise, ask for and complain about again and again.

    Feedback is cut into statements. A statement without a telling word of its own is meant
    like the one before it. Its theme is that pair of neighbouring telling words, or single
    word, which most feedback shares, so differently worded statements meet in one theme.
    ``months`` counts the months with the theme, and ``share_of_months`` sets them against
    the platform's months with feedback. Repeated rows therefore change nothing.
    """
    feedback = loaded_pilot.where(F.col("cumulative_feedback_from_customers").isNotNull()).select(
        F.rtrim("platform").alias("platform"), "month_date", F.lower("cumulative_feedback_from_customers").alias("text")
    ).distinct()
    words_of = lambda text: F.filter(F.split(text, r"[^\p{L}\p{N}'-]+"), lambda w: w != "")
    tone_of = F.coalesce(
        *[F.when(F.arrays_overlap("words", F.split(F.lit(words), " ")), F.lit(tone)) for tone, words in TONES.items()]
    )
    no_theme = F.split(F.lit(" ".join([FILLERS, *TONES.values()])), " ")
    statements = feedback.withColumn("statements", F.split("text", STATEMENT_ENDS)).select(
        "platform", "month_date", F.xxhash64("text").alias("of"), F.posexplode("statements").alias("at", "statement")
    )
    toned = statements.withColumn("words", words_of("statement")).withColumn("own_tone", tone_of)
    so_far = Window.partitionBy("platform", "month_date", "of").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    toned = toned.withColumn("tone", F.coalesce(F.last("own_tone", ignorenulls=True).over(so_far), F.lit("remark")))
    telling = toned.withColumn("words", F.filter("words", lambda w: ~F.array_contains(no_theme, w))).where(F.size("words") > 0)

    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    phrases = telling.withColumn("phrases", F.when(F.size("words") == 1, F.col("words")).otherwise(pairs))
    told = phrases.groupBy("platform", "month_date", "tone", "phrases").agg(F.min("statement").alias("statement"))
    common = told.select(F.explode(F.array_distinct("phrases")).alias("phrase")).groupBy("phrase").count()
    wordings = told.select("phrases").distinct().select("phrases", F.posexplode("phrases").alias("at", "phrase"))
    best = wordings.join(common, "phrase").groupBy("phrases").agg(F.max_by("phrase", F.struct("count", -F.col("at"))).alias("theme"))
    themes = told.join(best, "phrases").groupBy("platform", "tone", "theme").agg(
        F.count_distinct("month_date").alias("months"), F.min(F.trim("statement")).alias("example")
    )
    asked = feedback.groupBy("platform").agg(F.count_distinct("month_date").alias("_months"))
    return themes.where(F.col("months") >= min_months).join(asked, "platform").select(
        "platform", "tone", "theme", "months", (F.col("months") / F.col("_months")).alias("share_of_months"), "example"
    )
