"""Peneira: Spark jobs that turn messy applicant and student records into typed, validated tables."""
