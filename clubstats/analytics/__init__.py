"""Business reports: revenue, enrollments, class popularity and dashboard tables."""
