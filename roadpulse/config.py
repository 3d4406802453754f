"""Default parameters of the congestion model.

Every operator takes these as keyword arguments; the defaults here are the
values the traffic service runs with.
"""

# Mean Earth radius used by the great-circle distance, in kilometres.
EARTH_RADIUS_KM = 6371.0

# A ping is matched to a segment centre strictly closer than this.
MATCH_RADIUS_KM = 1.0

# Sliding event-time windows: one minute long, starting every 30 seconds.
WINDOW_DURATION = "1 minute"
WINDOW_SLIDE = "30 seconds"
WINDOW_SECONDS = 60
SLIDE_SECONDS = 30

# Event-time watermark delay of the streaming aggregation.
WATERMARK_DELAY = "2 minutes"
WATERMARK_SECONDS = 120

# Congestion labels: above CLEAR_ABOVE km/h is clear, above SLOW_ABOVE is slow,
# anything else is congested.
CLEAR_ABOVE = 45.0
SLOW_ABOVE = 20.0
STATUS_CLEAR = "clear"
STATUS_SLOW = "slow"
STATUS_CONGESTED = "congested"
STATUS_UNKNOWN = "unknown"

# Display colours of the status board, keyed by status.
STATUS_COLORS = {"clear": "green", "slow": "orange", "congested": "red"}
DEFAULT_COLOR = "grey"

# Segment id given to pings that match no segment.
UNKNOWN_SEGMENT = "unknown"

# Micro-batch trigger interval of the streaming job, in seconds.
TRIGGER_SECONDS = 90

# Plausible reported speeds lie strictly between these bounds (km/h).
MIN_PLAUSIBLE_KMH = 0.0
MAX_PLAUSIBLE_KMH = 150.0

# Key prefix of segment entries in the key/value state store.
STATE_KEY_PREFIX = "segment:"

# Message topics.
AVRO_TOPIC = "traffic.pings.avro"
JSON_TOPIC = "traffic.pings.json"

# Schema id written into the 5-byte header of framed Avro messages.
AVRO_SCHEMA_ID = 1

# History rows are kept for this many calendar months after their window date.
RETENTION_MONTHS = 3

# Largest catalogue that the segment matcher broadcasts to every task.
BROADCAST_SEGMENT_LIMIT = 100_000

# Largest number of messages in one micro-batch of a rate-limited stream.
MAX_MESSAGES_PER_BATCH = 10_000
