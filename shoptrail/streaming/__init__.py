"""Streaming versions of the batch tables, updated as files arrive.

Sessions and feed rows can arrive weeks late and must not be dropped, so there are no watermarks. Each
`*_writer` returns a configured stream writer with no trigger set: start it to run indefinitely, or
pass it to `run_available_now` to process the available data and stop.
"""
