"""Sources and sinks: the delivered corpus lines, text folders, the stop-word
list, the file listing and saved tab-separated stages."""
