"""End-to-end jobs that read inputs, write outputs and print reports. Called by the CLI."""
