-- Presentation lines reduced to the columns the facts need.
SELECT adsh, report, line, stmt, tag, version, plabel, source_file FROM fs_pre
