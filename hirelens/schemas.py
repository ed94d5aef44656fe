"""Declared schemas of the recruiting tables and of the staged records."""

from pyspark.sql import types as T

SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("submission_type", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

JOB_TEXT_COLUMNS = [
    "name", "description", "experience_years", "nice_to_have_skills", "skills",
    "school_names", "location", "prefered_titles", "location_preference",
    "employment_type", "add_notes",
]

JOBS = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in JOB_TEXT_COLUMNS]
    + [T.StructField("created_at", T.TimestampType()),
       T.StructField("updated_at", T.TimestampType())])

PEOPLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cv_url", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

CV_FILES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

MATCH_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("latency_ms", T.IntegerType()),
])

TABLES = {
    "submissions": SUBMISSIONS,
    "jobs": JOBS,
    "people": PEOPLE,
    "cv_files": CV_FILES,
    "cv_files_intl": CV_FILES,
    "match_replies": MATCH_REPLIES,
}

# The request-ready record of one cohort pair, in output order.
PREPARED_RECORD_FIELDS = [
    "person_id", "job_id", "job_name", "job_description", "cv_url", "submission_type",
    "employment_type", "notes", "target_locations", "must_have_keyword",
    "nice_to_have_keyword", "education_preferences", "experience", "current_titles",
]

PREPARED_RECORD = T.StructType(
    [T.StructField("person_id", T.LongType()), T.StructField("job_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PREPARED_RECORD_FIELDS[2:]])

ENRICHED_RECORD = T.StructType(
    PREPARED_RECORD.fields + [T.StructField("cvtext", T.StringType())])
