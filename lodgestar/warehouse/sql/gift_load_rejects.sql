SELECT doc_id, store_id, reason, item_no, description, items_lost FROM gift_rejects
