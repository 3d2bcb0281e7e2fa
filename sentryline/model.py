"""Names, wire fields and fixed values shared by every job."""

from pyspark.sql import types as T

# Identity of one topic record and the total order of arrival.
RECORD_KEY = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["arrival_time", "topic", "partition", "offset"]

# The producer's report topic.
TOPIC = "incident_reports"

# Threat labels of a city-minute count: above 3 is critical, above 0 moderate.
CRITICAL = "🔴 CRITICAL"
MODERATE = "🟡 MODERATE"
LOW = "🟢 LOW"
CRITICAL_ABOVE = 3
MODERATE_ABOVE = 0

# Point used when a city is missing from the gazetteer (latitude, longitude).
DEFAULT_LAT = 20.5937
DEFAULT_LON = 78.9629

# Uniform noise radius, in degrees, that the producer adds to each axis.
JITTER_DEGREES = 0.05

# Source labels the replay producer assigns, in the producer's order.
SOURCE_LABELS = [
    "CCTV_CAM_01",
    "CCTV_CAM_04",
    "POLICE_RADIO_DISPATCH",
    "CITIZEN_SOS_APP",
    "DRONE_SURVEILLANCE",
    "HELPLINE_CALL_100",
]

# Weapon words that make an incident critical, matched as lower-case substrings.
CRITICAL_WEAPON_WORDS = ["firearm", "knife", "explosive"]

# Marker rules, tested in order as case-sensitive substrings of the source id:
# (substring, class, colour, icon); anything else is the fallback below.
SOURCE_RULES = [
    ("CCTV", "cctv", "blue", "camera"),
    ("POLICE", "police", "darkblue", "shield"),
    ("DRONE", "drone", "green", "plane"),
    ("SOS", "sos", "red", "exclamation-triangle"),
]
SOURCE_FALLBACK = ("other", "gray", "info-sign")

# Tokens of the history export that mean "no weapon recorded".
WEAPON_NULL_TOKENS = ["", "None", "NaN", "nan"]

# Date layouts found in the history export, tried in this order.
HISTORY_DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm", "yyyy-MM-dd"]

# Payload keys of the fixed report schema: (wire key, column, type).
PAYLOAD_FIELDS = [
    ("Report Number", "report_number", T.LongType()),
    ("source_id", "source_id", T.StringType()),
    ("timestamp", "event_text", T.StringType()),
    ("City", "city", T.StringType()),
    ("latitude", "latitude", T.DoubleType()),
    ("longitude", "longitude", T.DoubleType()),
    ("Crime Description", "description", T.StringType()),
    ("Weapon Used", "weapon", T.StringType()),
]

# History export columns in export order: (export name, column).
HISTORY_FIELDS = [
    ("Report Number", "report_id"),
    ("Date Reported", "date_reported"),
    ("Date of Occurrence", "date_of_occurrence"),
    ("City", "city"),
    ("Crime Description", "crime_description"),
    ("Victim Age", "victim_age"),
    ("Victim Gender", "victim_gender"),
    ("Weapon Used", "weapon_used"),
    ("Crime Domain", "crime_domain"),
    ("Police Deployed", "police_deployed"),
    ("Case Closed", "case_closed"),
]

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("date_reported", T.StringType()),
    T.StructField("date_of_occurrence", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("crime_description", T.StringType()),
    T.StructField("weapon_used", T.StringType()),
    T.StructField("victim_age", T.IntegerType()),
    T.StructField("victim_gender", T.StringType()),
    T.StructField("crime_domain", T.StringType()),
    T.StructField("police_deployed", T.IntegerType()),
    T.StructField("case_closed", T.StringType()),
])

GAZETTEER_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

FEED_SOURCES_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("installed_on", T.DateType()),
    T.StructField("home_city", T.StringType()),
])
