SELECT strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d--%H%M') AS bucket, line FROM text_feed
