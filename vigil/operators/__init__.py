"""DataFrame-to-DataFrame operators: records, windows, lateness, sequential rules,
silence detection, codecs, sinks and generators."""
