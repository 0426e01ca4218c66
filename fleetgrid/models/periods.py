"""The default time-based split of the history into training and evaluation periods."""

from datetime import UTC, datetime

TRAINING_START = datetime(2025, 3, 3, tzinfo=UTC)
TRAINING_END = datetime(2025, 3, 13, tzinfo=UTC)
