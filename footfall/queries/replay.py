"""Options that the queries use to replay a full table as a stream."""

from footfall.functions.time import HOUR
from footfall.streaming.runtime import FINISHED

# The shop's events arrive up to three hours late (see `feed_disorder_profile`). With this watermark delay,
# no event is treated as late, regardless of how a table is split into micro-batches.
REPLAY_OPTIONS = {"delay": 4 * HOUR, "pace": FINISHED}
