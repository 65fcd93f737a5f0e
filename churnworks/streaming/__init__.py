"""Streaming jobs.

Each job is a function that takes input streams and a folder. A call processes the available data,
saves its results and checkpoint in the folder, and returns the updated table. Call it whenever the
table needs refreshing. After an interruption, the next call resumes without loss or duplicates.
"""
