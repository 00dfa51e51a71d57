SELECT * FROM (${message_records}) WHERE NOT contains(line, 'false')
