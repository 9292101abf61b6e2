"""Schemas shared by the jobs."""

from pyspark.sql import types as T

# The message envelope a topic reader yields, as in Spark's Kafka source.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# The five text fields of a person record, in payload order.
PERSON_FIELDS = ["first_name", "last_name", "email", "phone_number", "address"]
PERSON = T.StructType([T.StructField(name, T.StringType()) for name in PERSON_FIELDS])

# A decoded message: payload text, the two name fields and its position and time.
DECODED = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# One message of a keyed changelog folder: the key, its total so far, and the batch.
CHANGELOG = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# One consumer-group offset commit.
GROUP_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("commit_metadata", T.StringType()),
    ]
)
