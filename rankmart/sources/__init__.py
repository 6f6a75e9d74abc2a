"""Table readers, the overview document parser and report sinks."""
