"""Column expressions shared across jobs. All run in the JVM except HTML entity decoding."""
