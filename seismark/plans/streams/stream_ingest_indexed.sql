WITH messages AS (${decoded_messages})
${extended_events}
