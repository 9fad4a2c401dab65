-- The component records of the accepted runs in the inbox.
SELECT * EXCLUDE (file_id, feed) FROM accepted_file_records WHERE feed = 'components'
