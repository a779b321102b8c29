"""Declared schemas of the panel event topic, its alert records and the demo table.

Nothing is inferred: readers declare these so that a missing column or a changed
type fails loudly instead of silently reshaping a job.
"""

from pyspark.sql import types as T

# Inner key of a panel event, in wire order.
SD_KEY = T.StructType(
    [
        T.StructField("idCountry", T.StringType()),
        T.StructField("idInstallation", T.IntegerType()),
        T.StructField("timestampEvent", T.LongType()),
        T.StructField("timestampEventDevice", T.LongType()),
    ]
)

# The 27 fields of a panel event, in wire (Avro declaration) order; every one nullable.
PANEL_EVENT = T.StructType(
    [
        T.StructField("armedType", T.StringType()),
        T.StructField("channelComm", T.StringType()),
        T.StructField("devManufacturer", T.IntegerType()),
        T.StructField("devType", T.StringType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("dhpEnable", T.IntegerType()),
        T.StructField("evNumber", T.StringType()),
        T.StructField("evSource", T.StringType()),
        T.StructField("evTTCU", T.BooleanType()),
        T.StructField("eventCode", T.StringType()),
        T.StructField("inOrOut", T.StringType()),
        T.StructField("protocolType", T.StringType()),
        T.StructField("sdKey", SD_KEY),
        T.StructField("sei", T.StringType()),
        T.StructField("serviceType", T.StringType()),
        T.StructField("sidPhoto", T.IntegerType()),
        T.StructField("signal", T.StringType()),
        T.StructField("simCarrier", T.StringType()),
        T.StructField("simNumber", T.IntegerType()),
        T.StructField("sintetic", T.BooleanType()),
        T.StructField("sourceType", T.StringType()),
        T.StructField("targetType", T.StringType()),
        T.StructField("timestampPhoto", T.LongType()),
        T.StructField("totalPhotos", T.IntegerType()),
        T.StructField("transmissionType", T.StringType()),
        T.StructField("utcTime", T.StringType()),
        T.StructField("zone", T.StringType()),
    ]
)

PANEL_EVENT_FIELDS = [f.name for f in PANEL_EVENT.fields]

# Schema id 1 on the topic: a wrapper whose only field is the nullable panel event.
EVENT_WRAPPER = T.StructType([T.StructField("panelEvent", PANEL_EVENT)])

# Schema id 2 on the topic: the silence ("missing test") alert record.
ALERT_PARAMETERS = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("installationId", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("timeInSeconds", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)
SILENCE_ALERT = T.StructType(
    [
        T.StructField("flowName", T.StringType()),
        T.StructField("parameters", ALERT_PARAMETERS),
    ]
)

# Schema ids used in the five-byte frame header of topic values.
EVENT_SCHEMA_ID = 1
ALERT_SCHEMA_ID = 2

# Decoded panel events as landed from the topic.
PANEL_EVENTS_TABLE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("panelEvent", PANEL_EVENT),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# What a record's arrival tells, and with it what the event-time rules use of the payload.
ARRIVALS = T.StructType([f for f in PANEL_EVENTS_TABLE if f.name != "panelEvent"])
EVENT_TIMES = T.StructType(
    [
        *ARRIVALS,
        T.StructField("panelEvent", T.StructType([PANEL_EVENT[name] for name in ("channelComm", "devType", "sdKey")])),
    ]
)

# Raw records, with the columns a topic reader (Spark's Kafka source) hands over.
RECORDS_TABLE = T.StructType(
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

# Burst alerts delivered by an upstream detector, text key and text count.
EXCESS_ALERTS_TABLE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The demo order table that the table-copy and fan-out examples work on.
DEMO_ORDERS_TABLE = T.StructType(
    [
        T.StructField("order_number", T.LongType()),
        T.StructField("price", T.DecimalType(32, 2)),
        T.StructField(
            "buyer",
            T.StructType(
                [
                    T.StructField("first_name", T.StringType()),
                    T.StructField("last_name", T.StringType()),
                ]
            ),
        ),
        T.StructField("order_time", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "panel_events": PANEL_EVENTS_TABLE,
    "panel_records": RECORDS_TABLE,
    "excess_alerts": EXCESS_ALERTS_TABLE,
    "demo_orders": DEMO_ORDERS_TABLE,
}
