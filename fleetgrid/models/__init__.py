"""Machine learning jobs on historical vehicle movements: prediction, segmentation and anomaly detection."""
