"""Explicit schemas for the traffic tables; nothing is ever inferred.

Times are naive wall-clock values, so every timestamp column is
``TIMESTAMP_NTZ``: results do not depend on the session time zone.
"""

from pyspark.sql import types as T

# Class columns of a log row, in log order; persons are not vehicles.
CLASS_COLUMNS = ("car", "motorcycle", "bus", "truck", "person")
VEHICLE_COLUMNS = ("car", "motorcycle", "bus", "truck")
MEASURE_COLUMNS = CLASS_COLUMNS + ("total",)

# The nine columns of a traffic log record, in file order.
LOG_FIELDS = ("timestamp", "camera_id") + MEASURE_COLUMNS + ("fps",)
# The stored log: the database id, then the nine record columns.
LOG_COLUMNS = ("id",) + LOG_FIELDS

LOG_RECORD = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("camera_id", T.StringType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in MEASURE_COLUMNS]
    + [T.StructField("fps", T.DoubleType())]
)

TRAFFIC_LOGS = T.StructType([T.StructField("id", T.LongType())] + LOG_RECORD.fields)

CAMERAS = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

TRAFFIC_EVENTS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampNTZType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

FRAMES = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("path", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ]
)

DETECTIONS = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("det_no", T.IntegerType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("bbox", T.ArrayType(T.DoubleType())),
        T.StructField("track_id", T.LongType()),
    ]
)

#: Clips kept as pictures: one PNG file per frame.
FRAME_IMAGES = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("image", T.BinaryType()),
    ]
)

TABLES = {
    "cameras": CAMERAS,
    "traffic_logs": TRAFFIC_LOGS,
    "traffic_events": TRAFFIC_EVENTS,
    "frames": FRAMES,
    "detections": DETECTIONS,
    "frame_images": FRAME_IMAGES,
}
